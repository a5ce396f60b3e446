-- The ten largest balances of each category and day.
WITH balances AS (
    SELECT insert_date, loan_category, customerid, count(*) AS row_count,
           coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
    FROM loan_snapshots WHERE customerid IS NOT NULL GROUP BY ALL
)
SELECT insert_date, loan_category,
       row_number() OVER (
           PARTITION BY insert_date, loan_category ORDER BY total_amount DESC, customerid
       )::INT AS borrower_rank,
       customerid, row_count, total_amount
FROM balances
QUALIFY borrower_rank <= 10
