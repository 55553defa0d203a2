-- Every milestone date text per container, with the first and last delivery that carried it.
SELECT container_number, milestone, value, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at
FROM (UNPIVOT carrier_feed ON departure_port_actual_departure_date, arrival_port_actual_arrival_date,
          arrival_port_actual_departure_date, destination_actual_arrival_date,
          house_bill_of_lading_release_date
      INTO NAME milestone VALUE value) u
WHERE value <> '' GROUP BY ALL
