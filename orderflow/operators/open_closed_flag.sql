-- Open/closed flag of every backlog line.
SELECT po_item_wid, container_name, flexport_container_number, carton_status, po_number,
       open_closed_orders
FROM __CLASSIFIED__ c
