-- Every review with its typed customer and date.
SELECT cid, positive_review, insert_date,
       CASE WHEN regexp_full_match(cid, ' *[0-9]{1,18} *')
            THEN try_cast(trim(cid, ' ') AS BIGINT) END AS customerid,
       CASE WHEN regexp_full_match(insert_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
             AND insert_date NOT LIKE '%0000%'
            THEN try_cast(trim(insert_date, ' ') AS DATE) END AS review_date
FROM classified_movie_review
