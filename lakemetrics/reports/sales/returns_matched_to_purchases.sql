-- Each return beside the latest sale at or before it.
WITH returned AS (
    SELECT customerid, stockcode, invoicedate AS returned_at,
           -sum(quantity)::BIGINT AS returned_units
    FROM user_purchase
    WHERE quantity < 0 AND customerid IS NOT NULL AND stockcode IS NOT NULL
      AND invoicedate IS NOT NULL
    GROUP BY ALL
)
SELECT r.*, s.invoicedate AS sold_at, s.invoiceno AS sale_invoiceno, s.unitprice AS sale_unitprice
FROM returned r
LEFT JOIN user_purchase s ON s.customerid = r.customerid AND s.stockcode = r.stockcode
    AND s.quantity > 0 AND s.invoicedate <= r.returned_at
QUALIFY row_number() OVER (
    PARTITION BY r.customerid, r.stockcode, r.returned_at
    ORDER BY s.invoicedate DESC, s.invoiceno NULLS LAST, s.unitprice NULLS LAST
) = 1
