-- The counts of the newest date on or before each requested day.
WITH counts AS (
    SELECT insert_date, loan_category, count(*) AS count FROM loan_snapshots GROUP BY ALL
),
requests AS (
    SELECT as_of, (
        SELECT max(insert_date) FROM counts WHERE as_of IS NULL OR insert_date <= as_of
    ) AS insert_date
    FROM (SELECT unnest([NULL, DATE '2021-06-21', DATE '2021-05-31', DATE '2021-05-22']) AS as_of)
)
SELECT as_of, loan_category, count, insert_date FROM requests JOIN counts USING (insert_date)
