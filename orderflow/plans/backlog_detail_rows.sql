-- Rows of the backlog detail report with every backlog column, report types applied.
WITH f0 AS (
    SELECT c.*, pl.piece_description
    FROM __CLASSIFIED__ c JOIN po_lines pl ON pl.po_item_wid = c.po_item_wid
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
             CAST(timezone('UTC', confirmation_date) AS DATE) AS confirmation_date,
             CAST(timezone('UTC', act_factory_finish_date) AS DATE) AS act_factory_finish_date,
             CASE WHEN regexp_full_match(departure_port_actual_departure_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(departure_port_actual_departure_date, '%Y-%m-%d') AS DATE) END AS departure_port_actual_departure_date,
             CASE WHEN regexp_full_match(arrival_port_actual_departure_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(arrival_port_actual_departure_date, '%Y-%m-%d') AS DATE) END AS arrival_port_actual_departure_date
           )
    FROM f
)
SELECT * FROM g
WHERE (destination_actual_arrival_date >= DATE '2022-01-01' OR destination_actual_arrival_date IS NULL)
  AND (so_date >= DATE '2020-01-01' OR so_date IS NULL)
  AND (so_launch_date >= DATE '2021-01-01' OR so_launch_date IS NULL)
