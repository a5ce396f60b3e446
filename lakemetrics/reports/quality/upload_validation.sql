-- Header problems and odd lines of each uploaded file.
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
),
bodies AS (
    SELECT file_id, trim(line_text, ' ') = '' AS blank, len(fields) AS width
    FROM split WHERE line_no <> 1
),
files AS (
    SELECT file_id, insert_date, uploaded_at, len(names) AS header_width,
           list_contains(names, 'loan_category') AS has_category,
           count(DISTINCT line_text) OVER (PARTITION BY insert_date, uploaded_at) > 1
               AS header_conflict,
           EXISTS (
               FROM loan_csv_lines l
               WHERE l.insert_date = h.insert_date AND l.uploaded_at > h.uploaded_at
           ) AS replaced
    FROM headers h
)
SELECT file_id, insert_date, uploaded_at, has_category, header_conflict, replaced,
       count(*) FILTER (NOT blank) AS records, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (NOT blank AND width < header_width) AS short_records,
       count(*) FILTER (NOT blank AND width > header_width) AS long_records
FROM files LEFT JOIN bodies USING (file_id)
GROUP BY ALL
