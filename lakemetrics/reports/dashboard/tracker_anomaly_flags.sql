-- Counts that stray from the median of the seven snapshots before.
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
compared AS (
    SELECT insert_date, loan_category, count, quantile_disc(count, 0.5) OVER recent AS baseline
    FROM dense
    WINDOW recent AS (
        PARTITION BY loan_category ORDER BY insert_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER recent = 7
)
SELECT *, CASE WHEN count > baseline THEN 'up' ELSE 'down' END AS direction
FROM compared
WHERE abs(count - baseline) >= 5 AND abs(count - baseline) * 5 > baseline
