-- The loan extract in its declared types, with each row's number of bad values.
WITH given AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (loan_category, branch, remarks)), ' '), ''),
           nullif(COLUMNS(['loan_category', 'branch', 'remarks']), '')
    FROM loan_extract
),
typed AS (
    SELECT
        CASE WHEN regexp_full_match(loan_id, '[+-]?[0-9]+')
             THEN try_cast(loan_id AS BIGINT) END AS loan_id,
        CASE WHEN regexp_full_match(customerid, '[+-]?[0-9]+')
             THEN try_cast(customerid AS BIGINT) END AS customerid,
        CASE WHEN length(loan_category) <= 100 THEN loan_category END AS loan_category,
        branch,
        CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
              AND abs(try_cast(amount AS DECIMAL(38, 2))) < 1000000000000
             THEN try_cast(amount AS DECIMAL(14, 2)) END AS amount,
        CASE WHEN regexp_full_match(opened_on, '\d{4}-\d\d-\d\d') AND opened_on NOT LIKE '0000%'
             THEN try_cast(opened_on AS DATE) END AS opened_on,
        CASE WHEN regexp_full_match(term_months, '[+-]?[0-9]+')
             THEN try_cast(term_months AS INT) END AS term_months,
        CASE WHEN regexp_full_match(interest_rate, '[+-]?[0-9]+(\.[0-9]+)?')
              AND abs(try_cast(interest_rate AS DECIMAL(38, 2))) < 1000
             THEN try_cast(interest_rate AS DECIMAL(5, 2)) END AS interest_rate,
        remarks,
        list_count([*COLUMNS(*)]) AS given_values
    FROM given
)
SELECT * EXCLUDE (given_values),
       (given_values - list_count([UNPACK(COLUMNS(* EXCLUDE (given_values))::VARCHAR)]))::INT
           AS bad_fields
FROM typed
