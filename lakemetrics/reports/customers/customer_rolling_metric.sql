-- Seven-day and running totals on each customer's active days.
WITH bought AS (
    SELECT customerid, insert_date, sum(quantity * unitprice) AS spend
    FROM user_purchase GROUP BY ALL
),
reviews AS (
    SELECT try_cast(trim(cid, ' ') AS BIGINT) AS customerid,
           try_cast(trim(insert_date, ' ') AS DATE) AS insert_date,
           count(*) FILTER (positive_review) AS review_score, count(*) AS review_count
    FROM classified_movie_review r
    WHERE regexp_full_match(cid, ' *[0-9]{1,18} *')
      AND regexp_full_match(r.insert_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
      AND try_cast(trim(r.insert_date, ' ') AS DATE) >= DATE '0001-01-01'
    GROUP BY 1, 2
),
days AS (
    SELECT * FROM bought FULL JOIN reviews USING (customerid, insert_date)
)
SELECT customerid, d.insert_date,
       coalesce(sum(e.spend) FILTER (d.insert_date - e.insert_date < 7), 0)::DECIMAL(38, 3)
           AS spend_7d,
       coalesce(sum(e.review_score) FILTER (d.insert_date - e.insert_date < 7), 0)::BIGINT
           AS review_score_7d,
       coalesce(sum(e.review_count) FILTER (d.insert_date - e.insert_date < 7), 0)::BIGINT
           AS review_count_7d,
       coalesce(sum(e.spend), 0)::DECIMAL(38, 3) AS spend_to_date
FROM days d JOIN days e USING (customerid)
WHERE e.insert_date <= d.insert_date
GROUP BY ALL
