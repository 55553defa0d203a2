-- Open lines, amount and best volume per vendor and carton status.
SELECT vendor, carton_status, count(*) AS lines, sum(total_amount) AS amount,
       sum(best_cbm) AS volume
FROM __CLASSIFIED__ c
WHERE open_closed_orders = 'open_order'
GROUP BY vendor, carton_status
