-- The ten products with the highest spend in each country.
WITH totals AS (
    SELECT country, stockcode, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(quantity * unitprice), 0)::DECIMAL(38, 3) AS spend
    FROM user_purchase WHERE stockcode IS NOT NULL GROUP BY ALL
),
descriptions AS (
    SELECT stockcode, first(detail ORDER BY n DESC, detail) AS detail
    FROM (SELECT stockcode, detail, count(*) AS n FROM user_purchase GROUP BY ALL)
    WHERE detail IS NOT NULL GROUP BY ALL
)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY spend DESC, stockcode)::INT AS product_rank,
       stockcode, detail, units, spend
FROM totals LEFT JOIN descriptions USING (stockcode)
QUALIFY product_rank <= 10
