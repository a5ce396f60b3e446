-- A profile of every column of the loan extract.
WITH frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM loan_extract UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       count(*) FILTER (value <> '') AS distinct_count,
       (max(length(value)) FILTER (value <> ''))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE loan_extract)) LEFT JOIN frequencies USING (column_name)
GROUP BY ALL
