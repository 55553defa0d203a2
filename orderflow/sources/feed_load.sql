-- Rows of the newest carrier feed delivery, the six delivered columns as delivered.
SELECT container_number, departure_port_actual_departure_date, arrival_port_actual_arrival_date,
       arrival_port_actual_departure_date, destination_actual_arrival_date,
       house_bill_of_lading_release_date
FROM carrier_feed
WHERE delivered_at = (SELECT max(delivered_at) FROM carrier_feed)
