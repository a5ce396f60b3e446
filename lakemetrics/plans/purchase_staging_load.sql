-- Purchase lines typed by position, with null for what cannot be read.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+')
             THEN try_cast(f[4] AS INT) END AS quantity,
        CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND f[5] NOT LIKE '0000%'
             THEN try_cast(f[5] AS TIMESTAMP) END AS invoicedate,
        CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?')
              AND abs(try_cast(f[6] AS DECIMAL(38, 3))) < 100000
             THEN try_cast(f[6] AS DECIMAL(8, 3)) END AS unitprice,
        CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+')
             THEN try_cast(f[7] AS BIGINT) END AS customerid
    FROM (SELECT *, string_split(line_text, ',') AS f FROM purchase_text_lines)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT nullif(f[1], '') AS invoiceno, nullif(f[2], '') AS stockcode, nullif(f[3], '') AS detail,
       quantity, invoicedate, unitprice, customerid, nullif(f[8], '') AS country, insert_date
FROM parsed
