-- Carton status of every backlog line under the canonical rules.
SELECT po_item_wid, container_name, flexport_container_number, carton_status
FROM __CLASSIFIED__ c
