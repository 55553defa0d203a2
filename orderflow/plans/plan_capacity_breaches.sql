-- Weeks in which a planning path (path A as a whole, paths B and C per vendor) expects more
-- distinct containers than its weekly capacity: 60 for path A, the vendor's capacity setting for
-- paths B and C, where lines not shipped yet count by their planned container.
SELECT restart_path, vendor, delivery_week, lines, containers, weekly_capacity,
       containers - weekly_capacity AS excess
FROM (
    SELECT restart_path,
           CASE WHEN restart_path = 'Restart A' THEN NULL ELSE vendor END AS vendor,
           CAST(date_trunc('week', exp_deliv_date) AS DATE) AS delivery_week,
           count(*) AS lines,
           count(DISTINCT CASE
               WHEN restart_path <> 'Restart A'
                    AND carton_status IN ('PO Complete', 'PO Confirmed', 'PO Created')
               THEN 'planned ' || con_cnt
               WHEN trim(container_name) <> '' THEN container_name END) AS containers,
           max(CASE WHEN restart_path = 'Restart A' THEN 60 ELSE cbm_con_cap END) AS weekly_capacity
    FROM __RESTART_PLAN__ p
    WHERE exp_deliv_date IS NOT NULL
    GROUP BY 1, 2, 3
) w
WHERE containers > weekly_capacity
