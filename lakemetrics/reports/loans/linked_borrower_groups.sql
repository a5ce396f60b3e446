-- Customers connected through shared loans.
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT loan_id, customerid FROM loan_snapshots WHERE customerid IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.customerid, b.customerid AS other
    FROM holdings a JOIN holdings b USING (loan_id)
),
reach AS (
    SELECT customerid, customerid AS origin FROM holdings
    UNION
    SELECT other, origin FROM reach JOIN links USING (customerid) WHERE origin < other
),
members AS (SELECT customerid, min(origin) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT customerid) AS group_size,
           count(DISTINCT loan_id) AS group_loans
    FROM members JOIN holdings USING (customerid) GROUP BY ALL
)
SELECT customerid, group_id, group_size, group_loans FROM members JOIN sizes USING (group_id)
