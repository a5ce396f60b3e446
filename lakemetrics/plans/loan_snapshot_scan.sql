-- One date's snapshot as text.
SELECT nullif(COLUMNS(* EXCLUDE (insert_date))::VARCHAR, '')
FROM loan_snapshots
WHERE insert_date = DATE '2021-05-23'
