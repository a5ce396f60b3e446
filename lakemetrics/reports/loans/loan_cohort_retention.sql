-- How many loans of each cohort are in each later snapshot.
WITH states AS (
    SELECT loan_id, insert_date, min(loan_category) AS loan_category
    FROM loan_snapshots WHERE loan_id IS NOT NULL GROUP BY ALL
),
members AS (
    SELECT loan_id, insert_date AS cohort_date, loan_category FROM states
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY insert_date) = 1
)
SELECT cohort_date, m.loan_category, d.insert_date, count(*) AS cohort_size,
       count(s.loan_id) AS loans_present, count(s.loan_id) / count(*) AS retention
FROM members m
JOIN (SELECT DISTINCT insert_date FROM loan_snapshots) d ON d.insert_date >= cohort_date
LEFT JOIN states s ON s.loan_id = m.loan_id AND s.insert_date = d.insert_date
GROUP BY ALL
