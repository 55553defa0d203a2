-- Delivery-planning path of every backlog line.
SELECT po_item_wid, container_name, flexport_container_number, carton_status, vendor, restart_path
FROM __CLASSIFIED__ c
