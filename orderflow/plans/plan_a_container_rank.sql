-- Path-A delivery dates, distinct (release flag, port arrival, container) ranked first in first out.
WITH a AS (
    SELECT p.*, CASE WHEN house_bill_of_lading_release_date IS NULL THEN 2 ELSE 1 END AS hbol
    FROM __PLANNED__ p WHERE restart_path = 'Restart A'
),
r AS (
    SELECT a.*, CAST(dense_rank() OVER (ORDER BY hbol ASC NULLS LAST, arrival_port_actual_arrival_date ASC NULLS LAST, container_name ASC NULLS LAST) AS INTEGER) AS con_rank FROM a
),
x AS (
    SELECT r.*, DATE '2022-11-14' AS restart_date, 0 AS cbm_con_cap, 14 AS buffer, 0 AS con_cnt,
           CAST(((con_rank // 60) + 1) * 7 AS INTEGER) AS restart_logic, 28 AS remaining_lead_time
    FROM r
),
y AS (
    SELECT x.*, CAST(restart_date + (buffer + restart_logic + remaining_lead_time) AS DATE) AS deliv_date_proto
    FROM x
)
SELECT po_item_wid, container_name, vendor, carton_status, restart_path, hbol, unshipped,
       con_rank AS con_rank, restart_date, cbm_con_cap, buffer, con_cnt, restart_logic,
       remaining_lead_time, deliv_date_proto,
       CASE WHEN carton_status IS NOT NULL
                 AND carton_status NOT IN ('PO Complete', 'PO Confirmed', 'PO Created')
                 THEN deliv_date_proto
            WHEN deliv_date_proto - 70 > DATE '2023-01-09' THEN deliv_date_proto + 21
            ELSE deliv_date_proto END AS exp_deliv_date
FROM y
