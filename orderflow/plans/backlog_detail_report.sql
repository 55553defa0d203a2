-- Backlog detail report: the 25 report columns.
SELECT so_launch_date, so_num_ns, po_number, po_line_number, sku, piece_description, comp_qty,
       total_amount, carton_status, container_name, flexport_container_number, vendor,
       shipping_zip, email, est_cbm, cbm, confirmation_date, act_factory_finish_date,
       departure_port_actual_departure_date, actual_departure_date,
       arrival_port_actual_arrival_date, actual_arrival_port_date,
       arrival_port_actual_departure_date, destination_actual_arrival_date, actual_arrival_wh_date
FROM __BACKLOG_DETAIL_ROWS__ r
