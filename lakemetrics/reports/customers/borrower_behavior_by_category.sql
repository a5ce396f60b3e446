-- Daily spend and reviews of each loan category's borrowers.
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
)
SELECT insert_date, loan_category, count(*) AS borrowers, count(bought.customerid) AS buyers,
       coalesce(sum(spend), 0)::DECIMAL(38, 3) AS spend,
       coalesce(sum(review_score), 0)::BIGINT AS review_score,
       coalesce(sum(review_count), 0)::BIGINT AS review_count
FROM (SELECT DISTINCT insert_date, loan_category, customerid FROM loan_snapshots)
LEFT JOIN bought USING (customerid, insert_date)
LEFT JOIN reviews USING (customerid, insert_date)
WHERE customerid IS NOT NULL
GROUP BY ALL
