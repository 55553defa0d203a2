-- Open standard made-to-order lines ranked by progress (RANK over nine keys).
WITH k AS (
    SELECT destination_actual_arrival_date, actual_arrival_wh_date,
           arrival_port_actual_departure_date, arrival_port_actual_arrival_date,
           actual_arrival_port_date, departure_port_actual_departure_date, actual_departure_date,
           act_factory_finish_date, so_launch_date, best_cbm,
           CASE WHEN arrival_port_actual_departure_date IS NULL
                     AND flexport_container_number IS NOT NULL THEN 0
                WHEN arrival_port_actual_departure_date IS NOT NULL THEN 1 ELSE 2 END AS pd_class
    FROM __CLASSIFIED__ c
    WHERE open_closed_orders = 'open_order'
      AND vendor NOT IN (SELECT value FROM backlog_config WHERE kind = 'exclude_vendor')
      AND std_index = 'std'
      AND so_status NOT IN ('cancellation', 'canceled')
      AND mto_dropship = 'MTO'
)
SELECT destination_actual_arrival_date, actual_arrival_wh_date,
       arrival_port_actual_departure_date, arrival_port_actual_arrival_date,
       actual_arrival_port_date, departure_port_actual_departure_date, actual_departure_date,
       act_factory_finish_date, so_launch_date, best_cbm,
       rank() OVER (ORDER BY destination_actual_arrival_date ASC NULLS LAST,
                             actual_arrival_wh_date ASC NULLS LAST, pd_class ASC,
                             arrival_port_actual_departure_date ASC NULLS LAST,
                             arrival_port_actual_arrival_date ASC NULLS LAST,
                             actual_arrival_port_date ASC NULLS LAST,
                             departure_port_actual_departure_date ASC NULLS LAST,
                             actual_departure_date ASC NULLS LAST,
                             act_factory_finish_date ASC NULLS LAST,
                             so_launch_date ASC NULLS LAST) AS priority
FROM k
