-- The daily counts whose category fits the serving table.
SELECT loan_category, count(*) AS count, insert_date::VARCHAR AS insert_date
FROM loan_snapshots
WHERE coalesce(length(loan_category), 0) <= 100
GROUP BY ALL
