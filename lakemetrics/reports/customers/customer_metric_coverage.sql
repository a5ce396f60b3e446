-- Each day's customers and spend by whether they bought, reviewed or both.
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
customers AS (
    SELECT insert_date, spend,
           CASE WHEN b.insert_date IS NULL THEN 'reviewed'
                WHEN b.customerid IS NULL THEN 'guest'
                WHEN review_count IS NULL THEN 'bought' ELSE 'both' END AS kind
    FROM bought b FULL JOIN reviews USING (customerid, insert_date)
)
SELECT insert_date,
       count(*) FILTER (kind = 'both') AS matched_customers,
       count(*) FILTER (kind = 'bought') AS buyers_only,
       count(*) FILTER (kind = 'reviewed') AS reviewers_only,
       coalesce(sum(spend) FILTER (kind = 'both'), 0)::DECIMAL(38, 3) AS matched_spend,
       coalesce(sum(spend) FILTER (kind = 'bought'), 0)::DECIMAL(38, 3) AS unmatched_spend,
       coalesce(sum(spend) FILTER (kind = 'guest'), 0)::DECIMAL(38, 3) AS guest_spend
FROM customers
GROUP BY ALL
