-- Each buyer's fifth by recency, frequency and spend.
WITH buyers AS (
    SELECT customerid, max(insert_date) AS last_date,
           count(DISTINCT invoiceno) FILTER (quantity > 0) AS invoices,
           coalesce(sum(quantity * unitprice), 0)::DECIMAL(38, 3) AS spend
    FROM user_purchase WHERE customerid IS NOT NULL GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
