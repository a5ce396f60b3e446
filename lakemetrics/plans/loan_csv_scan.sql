-- The records of all uploaded files, by header name.
WITH split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%"' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g')
             ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
    FROM loan_csv_lines
),
headers AS (
    SELECT *, [lower(name) FOR name IN fields] AS names FROM split WHERE line_no = 1
)
SELECT s.insert_date, s.uploaded_at,
       nullif(s.fields[list_position(names, 'loan_id')], '') AS loan_id,
       nullif(s.fields[list_position(names, 'customerid')], '') AS customerid,
       nullif(s.fields[list_position(names, 'loan_category')], '') AS loan_category,
       nullif(s.fields[list_position(names, 'branch')], '') AS branch,
       nullif(s.fields[list_position(names, 'amount')], '') AS amount,
       nullif(s.fields[list_position(names, 'opened_on')], '') AS opened_on,
       nullif(s.fields[list_position(names, 'remarks')], '') AS remarks
FROM split s LEFT JOIN headers USING (file_id)
WHERE s.line_no <> 1 AND trim(s.line_text, ' ') <> ''
