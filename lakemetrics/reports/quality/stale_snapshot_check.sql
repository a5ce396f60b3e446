-- The multiset difference between consecutive snapshots, both ways.
WITH dates AS (
    SELECT insert_date, lag(insert_date) OVER (ORDER BY insert_date) AS previous_date
    FROM (SELECT DISTINCT insert_date FROM loan_snapshots)
),
carried AS (
    SELECT s.* REPLACE (d.insert_date AS insert_date)
    FROM loan_snapshots s JOIN dates d ON s.insert_date = d.previous_date
),
added AS (FROM loan_snapshots EXCEPT ALL FROM carried),
removed AS (FROM carried EXCEPT ALL FROM loan_snapshots),
compared AS (
    SELECT insert_date, previous_date,
           (SELECT count(*) FROM added WHERE insert_date = d.insert_date) AS rows_added,
           (SELECT count(*) FROM removed WHERE insert_date = d.insert_date) AS rows_removed
    FROM dates d WHERE previous_date IS NOT NULL
)
SELECT *, rows_added = 0 AND rows_removed = 0 AS stale FROM compared
