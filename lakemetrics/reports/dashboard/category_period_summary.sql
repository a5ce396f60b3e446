-- Weekly and monthly figures over each period's snapshot dates.
WITH counts AS (
    SELECT insert_date, loan_category, count(*) AS count FROM loan_snapshots GROUP BY ALL
),
dense AS (
    SELECT grid.loan_category, grid.insert_date, coalesce(counts.count, 0) AS count
    FROM (
        SELECT loan_category, unnest((SELECT list(DISTINCT insert_date) FROM counts)) AS insert_date
        FROM (SELECT DISTINCT loan_category FROM counts)
    ) grid
    LEFT JOIN counts ON counts.insert_date = grid.insert_date
        AND counts.loan_category IS NOT DISTINCT FROM grid.loan_category
)
SELECT period_kind, date_trunc(period_kind, insert_date)::DATE AS period_start, loan_category,
       count(*)::INT AS snapshot_days, arg_max(count, insert_date) AS closing_count,
       avg(count) AS mean_count, min(count) AS min_count, max(count) AS max_count
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM dense)
GROUP BY ALL
HAVING max(count) > 0
