-- Each category's daily counts in a range of dates.
WITH counts AS (
    SELECT insert_date, loan_category, count(*) AS count FROM loan_snapshots GROUP BY ALL
)
SELECT loan_category, insert_date, count,
       row_number() OVER (PARTITION BY loan_category ORDER BY insert_date)::INT AS point_no
FROM counts
WHERE insert_date BETWEEN DATE '2021-05-30' AND DATE '2021-06-30'
