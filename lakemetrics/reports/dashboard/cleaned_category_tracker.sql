-- Daily counts per category, ignoring case and spacing.
SELECT insert_date,
       nullif(upper(trim(regexp_replace(loan_category, '[ \t\x{A0}]+', ' ', 'g'), ' ')), '')
           AS clean_category,
       count(*) AS row_count, count(DISTINCT loan_id) AS loans,
       count(DISTINCT loan_category) AS spellings
FROM loan_snapshots
GROUP BY ALL
