-- Unreadable date values in the newest carrier feed delivery.
WITH newest AS (
    SELECT * FROM carrier_feed WHERE delivered_at = (SELECT max(delivered_at) FROM carrier_feed)
),
cells AS (
    SELECT container_number, 'departure_port_actual_departure_date' AS column_name,
           departure_port_actual_departure_date AS value FROM newest
    UNION ALL SELECT container_number, 'arrival_port_actual_arrival_date',
           arrival_port_actual_arrival_date FROM newest
    UNION ALL SELECT container_number, 'arrival_port_actual_departure_date',
           arrival_port_actual_departure_date FROM newest
    UNION ALL SELECT container_number, 'destination_actual_arrival_date',
           destination_actual_arrival_date FROM newest
    UNION ALL SELECT container_number, 'house_bill_of_lading_release_date',
           house_bill_of_lading_release_date FROM newest
)
SELECT container_number, column_name, value, count(*) AS n
FROM cells
WHERE value IS NOT NULL AND value <> ''
  AND NOT (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(value, '%Y-%m-%d') IS NOT NULL)
GROUP BY container_number, column_name, value
