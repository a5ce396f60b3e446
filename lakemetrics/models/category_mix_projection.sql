-- Thirty steps of the Markov chain of observed category moves.
WITH RECURSIVE dates AS (
    SELECT insert_date, lag(insert_date) OVER (ORDER BY insert_date) AS previous_date
    FROM (SELECT DISTINCT insert_date FROM loan_snapshots)
),
states AS (
    SELECT loan_id, insert_date, min(loan_category) AS loan_category
    FROM loan_snapshots WHERE loan_id IS NOT NULL GROUP BY ALL
),
rates AS MATERIALIZED (
    SELECT a.loan_category AS source, b.loan_category AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.loan_category) AS rate
    FROM states a
    JOIN dates d ON d.previous_date = a.insert_date
    JOIN states b ON b.loan_id = a.loan_id AND b.insert_date = d.insert_date
    GROUP BY a.loan_category, b.loan_category
),
mix AS (
    SELECT 0 AS step, loan_category,
           (count(*) FILTER (insert_date = (SELECT max(insert_date) FROM dates)))::DOUBLE
               AS expected_loans
    FROM states GROUP BY loan_category
    UNION ALL
    SELECT step + 1, CASE WHEN rate IS NULL THEN loan_category ELSE target END,
           sum(expected_loans * coalesce(rate, 1))
    FROM mix LEFT JOIN rates ON source IS NOT DISTINCT FROM loan_category
    WHERE step < 30 GROUP BY 1, 2
)
SELECT grid.step, grid.loan_category, coalesce(expected_loans, 0) AS expected_loans
FROM (SELECT unnest(range(31))::INT AS step, loan_category FROM mix WHERE mix.step = 0) grid
LEFT JOIN mix ON mix.step = grid.step AND mix.loan_category IS NOT DISTINCT FROM grid.loan_category
