-- Missing values, repeats and a status for every calendar day.
WITH days AS (
    SELECT insert_date, count(*) AS row_count,
           count(*) - count(loan_id) AS null_ids,
           count(*) - count(loan_category) AS null_categories,
           count(*) FILTER (length(loan_category) > 100) AS wide_categories,
           count(loan_id) - count(DISTINCT loan_id) AS surplus_rows,
           lag(count(*)) OVER (ORDER BY insert_date) AS previous_rows
    FROM loan_snapshots GROUP BY insert_date
),
conflicts AS (
    SELECT insert_date, loan_id FROM (SELECT DISTINCT * FROM loan_snapshots)
    WHERE loan_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
calendar(insert_date) AS (
    SELECT unnest(generate_series(min(insert_date), max(insert_date), INTERVAL 1 DAY))::DATE
    FROM days
)
SELECT insert_date, coalesce(row_count, 0) AS row_count, coalesce(null_ids, 0) AS null_ids,
       coalesce(null_categories, 0) AS null_categories,
       coalesce(wide_categories, 0) AS wide_categories, coalesce(surplus_rows, 0) AS surplus_rows,
       (SELECT count(*) FROM conflicts c WHERE c.insert_date = calendar.insert_date)
           AS conflicting_loans,
       CASE WHEN days.row_count IS NULL THEN 'missing'
            WHEN days.row_count * 5 < previous_rows * 4 THEN 'short' ELSE 'ok' END AS status
FROM calendar LEFT JOIN days USING (insert_date)
