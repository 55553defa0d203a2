-- Exceptions report: recent open PO lines under the exceptions carton-status rules.
WITH cs AS (
    SELECT bl.*,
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
),
f0 AS (
    SELECT cs.*, pl.piece_description
    FROM cs JOIN po_lines pl ON pl.po_item_wid = cs.po_item_wid
),
f AS (
    SELECT * FROM f0
    WHERE carton_status IS DISTINCT FROM 'Delivered'
      AND std_index IS DISTINCT FROM 'miss_soi_wid' AND std_index IS DISTINCT FROM 'non_std'
      AND mto_dropship IS DISTINCT FROM 'Dropship'
      AND factory_status IS DISTINCT FROM 'Cancellation'
      AND so_status IS DISTINCT FROM 'cancellation'
      AND NOT coalesce(vendor IN (SELECT value FROM backlog_config WHERE kind = 'exclude_vendor'), false)
      AND NOT coalesce(container_name IN (SELECT value FROM backlog_config WHERE kind = 'exclude_container'), false)
      AND NOT coalesce(po_number IN (SELECT value FROM backlog_config WHERE kind = 'exclude_po'), false)
),
g AS (
    SELECT f.* REPLACE (
             CAST(strptime(destination_actual_arrival_date, '%Y-%m-%d') AS DATE) AS destination_actual_arrival_date,
             CAST(strptime(arrival_port_actual_arrival_date, '%Y-%m-%d') AS DATE) AS arrival_port_actual_arrival_date,
             CAST(timezone('UTC', confirmation_date) AS DATE) AS confirmation_date,
             CAST(timezone('UTC', act_factory_finish_date) AS DATE) AS act_factory_finish_date
           )
    FROM f
)
SELECT so_launch_date, so_num_ns, po_number, po_line_number, sku, piece_description, comp_qty,
       total_amount, carton_status, container_name, flexport_container_number, vendor,
       shipping_zip, email, est_cbm, cbm, confirmation_date, act_factory_finish_date,
       departure_port_actual_departure_date, actual_departure_date,
       arrival_port_actual_arrival_date, actual_arrival_port_date,
       arrival_port_actual_departure_date, destination_actual_arrival_date, actual_arrival_wh_date
FROM g
WHERE (destination_actual_arrival_date >= DATE '2022-01-01' OR destination_actual_arrival_date IS NULL)
  AND (so_date >= DATE '2022-01-01' OR so_date IS NULL)
  AND (so_launch_date >= DATE '2022-01-01' OR so_launch_date IS NULL)
  AND (so_launch_date >= DATE '2022-05-29' OR arrival_port_actual_arrival_date IS NULL)
