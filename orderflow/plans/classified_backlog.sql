-- Assembled backlog with carton status (canonical rules), open/closed flag,
-- exception flag and deciding rule, best volume, delivery sort and planning path.
WITH cs AS (
    SELECT bl.*,
      CASE
        WHEN so_status = 'delivered' OR delivery_pod_wid > 0 THEN 'Delivered'
        WHEN destination_actual_arrival_date IS NOT NULL AND delivery_pod_wid IS NULL THEN 'At GTZ'
        WHEN actual_arrival_wh_date IS NOT NULL AND delivery_pod_wid IS NULL THEN 'At GTZ'
        WHEN arrival_port_actual_departure_date IS NOT NULL AND destination_actual_arrival_date IS NULL THEN 'At Drayage Partner'
        WHEN arrival_port_actual_departure_date IS NOT NULL AND actual_arrival_wh_date IS NULL THEN 'At Drayage Partner'
        WHEN arrival_port_actual_arrival_date IS NOT NULL AND arrival_port_actual_departure_date IS NULL THEN 'At Arrival Port'
        WHEN actual_arrival_port_date IS NOT NULL THEN 'At Arrival Port'
        WHEN departure_port_actual_departure_date IS NOT NULL AND arrival_port_actual_arrival_date IS NULL THEN 'On Water'
        WHEN actual_departure_date IS NOT NULL AND actual_arrival_port_date IS NULL THEN 'On Water'
        WHEN act_factory_finish_date IS NOT NULL AND departure_port_actual_departure_date IS NULL THEN 'PO Complete'
        WHEN act_factory_finish_date IS NOT NULL AND actual_departure_date IS NULL THEN 'PO Complete'
        WHEN confirmation_date IS NOT NULL AND factory_status <> 'Closed' AND act_factory_finish_date IS NULL THEN 'PO Confirmed'
        WHEN confirmation_date IS NULL AND factory_status <> 'Closed' AND factory_status <> 'Cancellation' THEN 'PO Created'
      END AS carton_status
    FROM __BACKLOG_LINES__ bl
),
fl AS (
    SELECT cs.*,
      CASE WHEN regexp_full_match(destination_actual_arrival_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(destination_actual_arrival_date, '%Y-%m-%d') AS DATE) END AS d_arrival,
      container_name IN (SELECT value FROM backlog_config WHERE kind = 'exclude_container') AS x_container,
      po_number IN (SELECT value FROM backlog_config WHERE kind = 'exclude_po') AS x_po
    FROM cs
)
SELECT fl.*,
  CASE
    WHEN carton_status = 'Delivered' THEN 'closed_order'
    WHEN factory_status = 'Cancellation' THEN 'closed_order'
    WHEN x_container THEN 'closed_order'
    WHEN x_po THEN 'closed_order'
    WHEN so_date >= DATE '2020-01-01' THEN 'open_order'
    WHEN so_launch_date >= DATE '2021-01-01' THEN 'open_order'
    WHEN d_arrival IS NULL THEN 'open_order'
    WHEN d_arrival < DATE '2022-01-01' THEN 'closed_order'
    ELSE 'open_order'
  END AS open_closed_orders,
  CASE
    WHEN carton_status = 'Delivered' THEN 1
    WHEN factory_status = 'Cancellation' THEN 2
    WHEN x_container THEN 3
    WHEN x_po THEN 4
    WHEN so_date < DATE '2020-01-01' THEN 5
    WHEN so_launch_date < DATE '2021-01-01' THEN 6
    WHEN std_index = 'miss_soi_wid' THEN 7
    WHEN carton_status IS NULL THEN 8
    WHEN d_arrival IS NULL THEN 9
    WHEN d_arrival < DATE '2022-03-01' THEN 10
    ELSE 11
  END AS exception_rule,
  CAST(coalesce(cbm, est_cbm) AS DECIMAL(28, 4)) AS best_cbm,
  CASE
    WHEN carton_status = 'At GTZ' THEN 0
    WHEN carton_status = 'At Arrival Port' THEN 1
    WHEN carton_status = 'At Drayage Partner' THEN 2
    WHEN carton_status = 'On Water' THEN 3
    WHEN carton_status = 'PO Complete' THEN 4
    WHEN carton_status IS NULL THEN 6
    ELSE 5
  END AS carton_status_delivery_sort,
  CASE
    WHEN container_name IN (SELECT value FROM backlog_config WHERE kind = 'restart_a_container') THEN 'Restart A'
    WHEN vendor IN (SELECT value FROM backlog_config WHERE kind = 'path_b_vendor') THEN 'Restart B'
    WHEN vendor IN (SELECT value FROM backlog_config WHERE kind = 'path_c_vendor') THEN 'Restart C'
    ELSE 'ERROR'
  END AS restart_path
FROM fl
