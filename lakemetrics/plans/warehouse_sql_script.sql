-- Each branch's daily rows, and those of one category.
SELECT insert_date, branch, count(*) AS row_count,
       count(*) FILTER (loan_category = 'CAR, USED') AS category_count
FROM loan_snapshots
GROUP BY ALL
