-- Unbroken runs of snapshots in which a loan keeps its category.
WITH dates AS (
    SELECT insert_date, row_number() OVER (ORDER BY insert_date) AS snapshot_no
    FROM (SELECT DISTINCT insert_date FROM loan_snapshots)
),
states AS (
    SELECT loan_id, insert_date, min(loan_category) AS loan_category
    FROM loan_snapshots WHERE loan_id IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT loan_id, loan_category, min(insert_date) AS valid_from, max(snapshot_no) AS last_no
    FROM (
        SELECT *, snapshot_no - row_number() OVER (
            PARTITION BY loan_id, loan_category ORDER BY insert_date
        ) AS island
        FROM states JOIN dates USING (insert_date)
    )
    GROUP BY loan_id, loan_category, island
)
SELECT loan_id, row_number() OVER (PARTITION BY loan_id ORDER BY valid_from)::INT AS version_no,
       loan_category, valid_from, insert_date AS valid_to
FROM runs LEFT JOIN dates ON snapshot_no = last_no + 1
