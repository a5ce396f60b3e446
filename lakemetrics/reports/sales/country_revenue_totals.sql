-- Revenue by country and week, by country, and in all.
WITH lines AS (
    SELECT *, quantity * unitprice AS value, unnest(['country_week', 'country', 'total']) AS grain
    FROM user_purchase
)
SELECT grain, CASE WHEN grain <> 'total' THEN country END AS country,
       CASE WHEN grain = 'country_week' THEN date_trunc('week', insert_date)::DATE END
           AS week_start,
       coalesce(sum(value) FILTER (value > 0), 0)::DECIMAL(38, 3) AS gross_spend,
       coalesce(-sum(value) FILTER (value < 0), 0)::DECIMAL(38, 3) AS returned_spend,
       coalesce(sum(value), 0)::DECIMAL(38, 3) AS net_spend,
       count(DISTINCT invoiceno) AS invoices, count(DISTINCT customerid) AS customers
FROM lines
GROUP BY 1, 2, 3
