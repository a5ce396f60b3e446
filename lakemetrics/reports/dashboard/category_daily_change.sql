-- Each count beside that of the previous snapshot.
WITH dates AS (
    SELECT insert_date, lag(insert_date) OVER (ORDER BY insert_date) AS previous_date
    FROM (SELECT DISTINCT insert_date FROM loan_snapshots)
),
compared AS (
    SELECT d.insert_date, loan_category, previous_date,
           count(*) FILTER (s.insert_date = d.insert_date) AS count,
           count(*) FILTER (s.insert_date = previous_date) AS previous_count
    FROM dates d JOIN loan_snapshots s ON s.insert_date BETWEEN previous_date AND d.insert_date
    GROUP BY ALL
)
SELECT *, count - previous_count AS count_change,
       (count - previous_count) / nullif(previous_count, 0) AS change_ratio
FROM compared
