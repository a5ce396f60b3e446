-- The extract as CSV gives it back: unchanged, but with null for empty text.
SELECT nullif(COLUMNS(*), ''), '2021-05-23' AS insert_date FROM loan_extract
