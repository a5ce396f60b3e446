-- Each loan's record in the newest snapshot on or before a day.
SELECT loan_id, loan_category, amount, customerid
FROM loan_snapshots
WHERE loan_id IS NOT NULL AND insert_date = (
    SELECT max(insert_date) FROM loan_snapshots WHERE insert_date <= DATE '2021-06-15'
)
QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY loan_category NULLS LAST, amount NULLS LAST, customerid NULLS LAST
) = 1
