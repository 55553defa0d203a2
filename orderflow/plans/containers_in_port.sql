-- Containers in port per day, counted anew for each day.
WITH feed AS (
    SELECT translate(container_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
           min(CASE WHEN regexp_full_match(arrival_port_actual_arrival_date, '\d{4}-\d{2}-\d{2}')
                    THEN try_cast(arrival_port_actual_arrival_date AS DATE) END) AS arrival,
           min(CASE WHEN regexp_full_match(arrival_port_actual_departure_date, '\d{4}-\d{2}-\d{2}')
                    THEN try_cast(arrival_port_actual_departure_date AS DATE) END) AS departure,
           min(CASE WHEN regexp_full_match(destination_actual_arrival_date, '\d{4}-\d{2}-\d{2}')
                    THEN try_cast(destination_actual_arrival_date AS DATE) END) AS delivered
    FROM carrier_feed WHERE delivered_at = (SELECT max(delivered_at) FROM carrier_feed)
    GROUP BY 1
),
records AS (
    SELECT translate(container_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
           min(CAST(try_strptime(nullif(actual_arrival_port_wid, 0)::VARCHAR, '%Y%m%d') AS DATE)) AS arrival,
           min(CAST(try_strptime(nullif(actual_arrival_wh_wid, 0)::VARCHAR, '%Y%m%d') AS DATE)) AS stored
    FROM containers GROUP BY 1
),
stays AS (
    SELECT feed.name IS NULL AS unreported, coalesce(feed.arrival, records.arrival) AS arrival,
           coalesce(departure, least(delivered, stored)) AS departure
    FROM feed FULL JOIN records ON feed.name = records.name
    WHERE coalesce(feed.name, records.name) IS NOT NULL
),
valid AS (SELECT * FROM stays WHERE arrival IS NOT NULL AND (departure IS NULL OR departure >= arrival)),
days AS (
    SELECT CAST(unnest(generate_series((SELECT min(arrival) FROM valid), DATE '2023-01-20', INTERVAL 1 DAY))
                AS DATE) AS day
)
SELECT day, count(*) FILTER (arrival = day) AS arrived, count(*) FILTER (departure = day) AS departed,
       count(*) FILTER (arrival <= day AND (departure IS NULL OR departure > day)) AS in_port,
       count(*) FILTER (unreported AND arrival <= day AND (departure IS NULL OR departure > day)) AS unreported
FROM days CROSS JOIN valid GROUP BY day
