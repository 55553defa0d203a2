-- Whole delivery plan: path A by container rank, paths B and C by running volume.
SELECT po_item_wid, container_name, vendor, carton_status, restart_path, hbol, unshipped,
       CAST(con_rank AS DECIMAL(38, 4)) AS con_rank, restart_date, cbm_con_cap, buffer, con_cnt,
       restart_logic, remaining_lead_time, deliv_date_proto, exp_deliv_date
FROM __PLAN_A_CONTAINER_RANK__ a
UNION ALL SELECT * FROM __PLAN_B__ b
UNION ALL SELECT * FROM __PLAN_C__ c
