-- Open total and unshipped volume per container name.
SELECT container_name, count(*) AS lines, sum(best_cbm) AS volume,
       sum(CASE WHEN carton_status IN ('PO Complete', 'PO Confirmed', 'PO Created')
                THEN best_cbm END) AS unshipped
FROM __CLASSIFIED__ c
WHERE open_closed_orders = 'open_order' AND container_name IS NOT NULL AND container_name <> ''
GROUP BY container_name
