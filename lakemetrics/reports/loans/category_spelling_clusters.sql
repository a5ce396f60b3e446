-- Chains of spellings one edit apart, found by comparing every pair.
WITH RECURSIVE spellings AS (
    SELECT loan_category, upper(trim(loan_category, ' ')) AS word, count(*) AS row_count
    FROM loan_snapshots WHERE loan_category IS NOT NULL GROUP BY ALL
),
words AS (SELECT DISTINCT word FROM spellings),
links AS MATERIALIZED (
    SELECT a.word, b.word AS other
    FROM words a JOIN words b ON abs(length(a.word) - length(b.word)) <= 1
    WHERE list_bool_or([
        left(a.word, i) = left(b.word, i) AND (
            substr(a.word, i + 2) IN (substr(b.word, i + 1), substr(b.word, i + 2))
            OR substr(a.word, i + 1) = substr(b.word, i + 2)
        )
        FOR i IN range(length(a.word) + 1)
    ])
),
reach AS (
    SELECT word, word AS other FROM words
    UNION
    SELECT reach.word, links.other FROM reach JOIN links ON links.word = reach.other
)
SELECT s.loan_category, s.row_count,
       first(m.loan_category ORDER BY m.row_count DESC, m.loan_category) AS standard_category,
       count(*) AS cluster_spellings, sum(m.row_count)::BIGINT AS cluster_rows
FROM spellings s JOIN reach USING (word) JOIN spellings m ON m.word = reach.other
GROUP BY ALL
