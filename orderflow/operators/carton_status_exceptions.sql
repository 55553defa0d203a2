-- Carton status under the exceptions rule set, naming conflicts between sources.
SELECT po_item_wid, container_name, flexport_container_number,
  CASE
    WHEN so_status = 'delivered' THEN 'Delivered'
    WHEN delivery_pod_wid > 0 THEN 'Issue: Delivery POD Date but SO_Status not ''delivered'''
    WHEN destination_actual_arrival_date IS NOT NULL AND delivery_pod_wid IS NULL THEN 'At GTZ'
    WHEN actual_arrival_wh_date IS NOT NULL AND flexport_container_number IS NOT NULL AND delivery_pod_wid IS NULL THEN 'Issue: Netsuite WH Arrival Date but NO Flexport Arrival Date'
    WHEN actual_arrival_wh_date IS NOT NULL AND delivery_pod_wid IS NULL THEN 'At GTZ - Non-Flexport Container'
    WHEN arrival_port_actual_departure_date IS NOT NULL AND destination_actual_arrival_date IS NULL THEN 'At Drayage Partner'
    WHEN arrival_port_actual_departure_date IS NOT NULL AND actual_arrival_wh_date IS NULL THEN 'Issue: Netsuite '
    WHEN arrival_port_actual_arrival_date IS NOT NULL AND arrival_port_actual_departure_date IS NULL THEN 'At Arrival Port'
    WHEN actual_arrival_port_date IS NOT NULL THEN 'At Arrival Port 2'
    WHEN departure_port_actual_departure_date IS NOT NULL AND arrival_port_actual_arrival_date IS NULL THEN 'On Water'
    WHEN actual_departure_date IS NOT NULL AND actual_arrival_port_date IS NULL THEN 'On Water'
    WHEN act_factory_finish_date IS NOT NULL AND departure_port_actual_departure_date IS NULL THEN 'PO Complete'
    WHEN act_factory_finish_date IS NOT NULL AND actual_departure_date IS NULL THEN 'PO Complete'
    WHEN confirmation_date IS NOT NULL AND factory_status <> 'Closed' AND act_factory_finish_date IS NULL THEN 'PO Confirmed'
    WHEN confirmation_date IS NULL AND factory_status <> 'Closed' AND factory_status <> 'Cancellation' THEN 'PO Created'
  END AS carton_status
FROM __BACKLOG_LINES__ bl
