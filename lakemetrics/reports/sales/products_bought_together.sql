-- Pairs of products on three or more of the same invoices, by brute force.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY stockcode) AS baskets
    FROM (SELECT DISTINCT invoiceno, stockcode FROM user_purchase WHERE quantity > 0)
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL
)
SELECT a.stockcode AS stockcode_a, b.stockcode AS stockcode_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT invoiceno) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode
GROUP BY a.stockcode, b.stockcode, a.baskets, b.baskets
HAVING count(*) >= 3
