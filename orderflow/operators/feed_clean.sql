-- Carrier feed with '' turned into NULL in the container and date columns.
SELECT nullif(container_number, '') AS container_number, delivered_at, feed_file,
       nullif(departure_port_actual_departure_date, '') AS departure_port_actual_departure_date,
       nullif(arrival_port_actual_arrival_date, '') AS arrival_port_actual_arrival_date,
       nullif(arrival_port_actual_departure_date, '') AS arrival_port_actual_departure_date,
       nullif(destination_actual_arrival_date, '') AS destination_actual_arrival_date,
       nullif(house_bill_of_lading_release_date, '') AS house_bill_of_lading_release_date
FROM carrier_feed
