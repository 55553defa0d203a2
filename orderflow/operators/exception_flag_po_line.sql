-- Exception flag as the PO-line backlog computes it (rules 1 to 10).
WITH s AS (
    SELECT bl.*,
    CASE
    WHEN so_status = 'delivered' OR delivery_pod_wid > 0 THEN 'Delivered'
    WHEN destination_actual_arrival_date IS NOT NULL AND delivery_pod_wid IS NULL THEN 'At GTZ'
    WHEN actual_arrival_wh_date IS NOT NULL AND delivery_pod_wid IS NULL THEN 'At GTZ'
    WHEN arrival_port_actual_departure_date IS NOT NULL AND destination_actual_arrival_date IS NULL THEN 'At Drayage Partner'
    WHEN arrival_port_actual_departure_date IS NOT NULL AND actual_arrival_wh_date IS NULL THEN 'At Drayage Partner'
    WHEN arrival_port_actual_arrival_date IS NOT NULL AND arrival_port_actual_departure_date IS NULL THEN 'At Arrival Port'
    WHEN actual_arrival_port_date IS NOT NULL THEN 'At Arrival Port 2'
    WHEN departure_port_actual_departure_date IS NOT NULL AND arrival_port_actual_arrival_date IS NULL THEN 'On Water'
    WHEN actual_departure_date IS NOT NULL AND actual_arrival_port_date IS NULL THEN 'On Water'
    WHEN act_factory_finish_date IS NOT NULL AND departure_port_actual_departure_date IS NULL THEN 'PO Complete'
    WHEN act_factory_finish_date IS NOT NULL AND actual_departure_date IS NULL THEN 'PO Complete'
    WHEN confirmation_date IS NOT NULL AND factory_status <> 'Closed' AND act_factory_finish_date IS NULL THEN 'PO Confirmed'
    WHEN confirmation_date IS NULL AND factory_status <> 'Closed' AND factory_status <> 'Cancellation' THEN 'PO Created'
  END AS carton_status,
      CASE WHEN regexp_full_match(bl.destination_actual_arrival_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(bl.destination_actual_arrival_date, '%Y-%m-%d') AS DATE) END AS d_arrival
    FROM __BACKLOG_LINES__ bl
)
SELECT po_item_wid, container_name, flexport_container_number, carton_status, po_number,
  CASE
    WHEN carton_status = 'Delivered' THEN 'OK'
    WHEN factory_status = 'Cancellation' THEN 'OK'
    WHEN container_name IN (SELECT value FROM backlog_config WHERE kind = 'exclude_container') THEN 'Exception'
    WHEN po_number IN (SELECT value FROM backlog_config WHERE kind = 'exclude_po') THEN 'Exception'
    WHEN so_date < DATE '2020-01-01' THEN 'Exception'
    WHEN so_launch_date < DATE '2021-01-01' THEN 'Exception'
    WHEN std_index = 'miss_soi_wid' THEN 'Exception'
    WHEN d_arrival IS NULL THEN 'OK'
    WHEN d_arrival < DATE '2022-01-01' THEN 'Exception'
    ELSE 'OK'
  END AS exception_flag
FROM s
