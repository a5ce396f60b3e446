-- Late and repeated lines of each delivery date.
WITH lines AS (
    SELECT insert_date, insert_date - invoicedate::DATE AS lag,
           insert_date > min(insert_date) OVER (
               PARTITION BY invoiceno, stockcode, detail, quantity, invoicedate, unitprice,
                            customerid, country
           ) AS resent
    FROM user_purchase
)
SELECT insert_date, count(*) AS line_count,
       count(*) FILTER (lag IS NULL) AS undated_lines, count(*) FILTER (lag < 0) AS future_lines,
       count(*) FILTER (lag = 0) AS same_day_lines, count(*) FILTER (lag > 0) AS late_lines,
       (list(lag ORDER BY lag) FILTER (lag > 0))[(late_lines + 1) // 2]::INT AS median_late_days,
       count(*) FILTER (resent) AS resent_lines
FROM lines
GROUP BY insert_date
