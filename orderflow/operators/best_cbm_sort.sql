-- Best known volume and delivery-order rank of every backlog line.
SELECT po_item_wid, container_name, flexport_container_number, carton_status, cbm, est_cbm,
       best_cbm, carton_status_delivery_sort
FROM __CLASSIFIED__ c
