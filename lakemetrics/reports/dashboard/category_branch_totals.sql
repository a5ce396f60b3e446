-- Daily loans, borrowers and balance at four levels.
SELECT insert_date, grain,
       CASE WHEN grain LIKE 'category%' THEN loan_category END AS loan_category,
       CASE WHEN grain LIKE '%branch' THEN branch END AS branch,
       count(*) AS count, count(DISTINCT customerid) AS borrowers,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM (
    SELECT *, unnest(['category_branch', 'category', 'branch', 'total']) AS grain
    FROM loan_snapshots
)
GROUP BY 1, 2, 3, 4
