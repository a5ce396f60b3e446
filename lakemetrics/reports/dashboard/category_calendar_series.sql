-- Counts carried over the days without a run, with a seven-day mean.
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
),
days AS (
    SELECT calendar_date,
           (SELECT max(insert_date) FROM counts WHERE insert_date <= calendar_date) AS source_date
    FROM (
        SELECT unnest(generate_series(min(insert_date), max(insert_date), INTERVAL 1 DAY))::DATE
        FROM counts
    ) t(calendar_date)
)
SELECT loan_category, calendar_date, source_date, count,
       avg(count) OVER (PARTITION BY loan_category ORDER BY calendar_date ROWS 6 PRECEDING)
           AS mean_7d
FROM days JOIN dense ON insert_date = source_date
