-- Delivery dates of paths B and C. The unshipped volume adds up over path B as a whole and over
-- each vendor of path C; 60 units make a container, and a vendor's weekly containers make the weeks.
WITH lead_times(carton_status, waits, remaining_lead_time) AS (
    VALUES ('PO Created', true, 84), ('PO Confirmed', true, 84), ('PO Complete', true, 84),
           ('On Water', false, 77), ('At Arrival Port', false, 49), ('At Drayage Partner', false, 42),
           ('At GTZ', false, 35)
),
capacity AS (
    SELECT CASE kind WHEN 'path_b_vendor' THEN 'Restart B' ELSE 'Restart C' END AS restart_path,
           value AS vendor, max(amount) AS cbm_con_cap
    FROM backlog_config WHERE kind IN ('path_b_vendor', 'path_c_vendor') GROUP BY ALL
),
volumes AS (
    SELECT p.*, c.cbm_con_cap, t.remaining_lead_time, coalesce(t.waits, false) AS waits,
           sum(unshipped) OVER (
               PARTITION BY p.restart_path, CASE p.restart_path WHEN 'Restart C' THEN p.vendor END
               ORDER BY carton_status_delivery_sort NULLS LAST, act_factory_finish_date NULLS LAST,
                        so_date NULLS LAST, po_item_wid NULLS LAST, unshipped NULLS LAST,
                        container_name NULLS LAST, p.carton_status NULLS LAST
               ROWS UNBOUNDED PRECEDING) AS volume
    FROM __PLANNED__ p
    LEFT JOIN capacity c ON c.restart_path = p.restart_path AND c.vendor = p.vendor
    LEFT JOIN lead_times t ON t.carton_status = p.carton_status
    WHERE p.restart_path IN ('Restart B', 'Restart C')
),
weeks AS (
    SELECT *, CAST(round((volume + 30) / 60, 0) AS INTEGER) AS con_cnt,
           CASE WHEN waits THEN CAST((con_cnt // nullif(cbm_con_cap, 0) + 1) * 7 AS INTEGER) ELSE 0 END
               AS restart_logic
    FROM volumes
),
dates AS (
    SELECT *, CAST(DATE '2023-01-20' + (14 + restart_logic + remaining_lead_time) AS DATE) AS deliv_date_proto
    FROM weeks
)
SELECT po_item_wid, container_name, vendor, carton_status, restart_path, 0 AS hbol, unshipped,
       CAST(volume AS DECIMAL(38, 4)) AS con_rank, DATE '2023-01-20' AS restart_date, cbm_con_cap,
       14 AS buffer, con_cnt, restart_logic, remaining_lead_time, deliv_date_proto,
       CAST(deliv_date_proto + CASE WHEN (waits OR carton_status IS NULL)
                                         AND deliv_date_proto > DATE '2023-03-20' THEN 21 ELSE 0 END AS DATE)
           AS exp_deliv_date
FROM dates
