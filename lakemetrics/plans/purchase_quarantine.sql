-- The purchase lines that break a declared type or width.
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
SELECT file_id, line_no, insert_date,
       CASE WHEN len(f) <> 8 THEN 'field_count'
            WHEN length(f[1]) > 10 THEN 'invoiceno'
            WHEN length(f[2]) > 20 THEN 'stockcode'
            WHEN length(f[3]) > 1000 THEN 'detail'
            WHEN f[4] <> '' AND quantity IS NULL THEN 'quantity'
            WHEN f[5] <> '' AND invoicedate IS NULL THEN 'invoicedate'
            WHEN f[6] <> '' AND unitprice IS NULL THEN 'unitprice'
            WHEN f[7] <> '' AND customerid IS NULL THEN 'customerid'
            WHEN length(f[8]) > 20 THEN 'country' END AS reason,
       line_text
FROM parsed
WHERE reason IS NOT NULL
