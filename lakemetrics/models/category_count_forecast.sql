-- Each category's least-squares line, from exact sums.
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
series AS (
    SELECT loan_category, count AS y, insert_date - max(insert_date) OVER () AS x FROM dense
    QUALIFY sum(count) OVER (PARTITION BY loan_category ORDER BY insert_date) > 0
),
trends AS (
    SELECT loan_category, count(*) AS n,
           coalesce(
               (n * sum(x * y) - sum(x) * sum(y)) / nullif(n * sum(x * x) - sum(x) * sum(x), 0), 0
           ) AS slope,
           avg(y) - slope * avg(x) AS level
    FROM series GROUP BY loan_category
)
SELECT loan_category, (SELECT max(insert_date) FROM counts) + ahead::INT AS forecast_date,
       n::INT AS points, CASE WHEN abs(slope) > 1e-9 THEN slope ELSE 0 END AS daily_slope,
       CASE WHEN level + slope * ahead > 1e-9 THEN level + slope * ahead ELSE 0 END
           AS forecast_count
FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM trends)
