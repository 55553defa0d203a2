-- Exception flag of every backlog line (rules 1 to 11).
SELECT po_item_wid, container_name, flexport_container_number, carton_status, po_number,
       CASE WHEN exception_rule IN (1, 2, 9, 11) THEN 'OK' ELSE 'Exception' END AS exception_flag
FROM __CLASSIFIED__ c
