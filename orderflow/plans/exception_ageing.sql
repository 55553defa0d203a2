-- Open exception lines per deciding rule and sales-order age band, as of 2023-01-20.
WITH aged AS (
    SELECT exception_rule, total_amount, so_date,
           date_diff('day', so_date, DATE '2023-01-20') AS age
    FROM __CLASSIFIED__ c
    WHERE exception_rule NOT IN (1, 2, 9, 11) AND open_closed_orders = 'open_order'
)
SELECT CAST(exception_rule AS INTEGER) AS rule,
       CASE WHEN age IS NULL THEN 'unknown'
            WHEN age < 0 THEN 'future'
            WHEN age <= 30 THEN '0-30'
            WHEN age <= 90 THEN '31-90'
            WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365'
            ELSE 'over 365' END AS age_band,
       count(*) AS lines, sum(total_amount) AS amount, min(so_date) AS oldest_so_date
FROM aged
GROUP BY 1, 2
