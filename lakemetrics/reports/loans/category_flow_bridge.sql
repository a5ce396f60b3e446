-- Each category's movement between consecutive snapshots.
WITH dates AS (
    SELECT insert_date, lag(insert_date) OVER (ORDER BY insert_date) AS previous_date
    FROM (SELECT DISTINCT insert_date FROM loan_snapshots)
),
states AS (
    SELECT loan_id, insert_date, min(loan_category) AS loan_category
    FROM loan_snapshots WHERE loan_id IS NOT NULL GROUP BY ALL
),
carried AS (
    SELECT loan_id, d.insert_date, loan_category
    FROM states s JOIN dates d ON s.insert_date = d.previous_date
),
sides AS (
    SELECT insert_date, s.loan_category, true AS now, c.loan_id IS NULL AS alone,
           c.loan_category IS DISTINCT FROM s.loan_category AS differs
    FROM states s LEFT JOIN carried c USING (loan_id, insert_date)
    UNION ALL
    SELECT insert_date, c.loan_category, false, s.loan_id IS NULL,
           c.loan_category IS DISTINCT FROM s.loan_category
    FROM carried c LEFT JOIN states s USING (loan_id, insert_date)
)
SELECT insert_date, loan_category,
       count(*) FILTER (NOT now) AS opening_loans,
       count(*) FILTER (now AND alone) AS new_loans,
       count(*) FILTER (now AND NOT alone AND differs) AS moved_in,
       count(*) FILTER (NOT now AND NOT alone AND differs) AS moved_out,
       count(*) FILTER (NOT now AND alone) AS closed_loans,
       count(*) FILTER (now) AS closing_loans
FROM sides
WHERE insert_date > (SELECT min(insert_date) FROM dates)
GROUP BY ALL
