-- Each category's daily share and rank, by comparing it with every other.
WITH counts AS (
    SELECT insert_date, loan_category, count(*) AS count FROM loan_snapshots GROUP BY ALL
)
SELECT c.insert_date, c.loan_category, c.count, c.count / sum(other.count) AS share,
       (1 + count(*) FILTER (other.count > c.count))::INT AS count_rank,
       sum(other.count) FILTER (other.count >= c.count) / sum(other.count) AS cumulative_share
FROM counts c JOIN counts other USING (insert_date)
GROUP BY c.insert_date, c.loan_category, c.count
