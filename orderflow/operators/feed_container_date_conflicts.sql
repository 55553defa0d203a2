-- Containers whose port arrival date in the newest carrier feed delivery differs from the
-- arrival date on the container record; days_apart is container date minus feed date.
WITH feed AS (
    SELECT container_number,
           CASE WHEN regexp_full_match(arrival_port_actual_arrival_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(arrival_port_actual_arrival_date, '%Y-%m-%d') AS DATE) END
               AS feed_arrival_date
    FROM carrier_feed
    WHERE delivered_at = (SELECT max(delivered_at) FROM carrier_feed)
),
cont AS (
    SELECT container_name,
           CAST(CASE WHEN actual_arrival_port_wid BETWEEN 10000101 AND 99991231
                     THEN try_strptime(CAST(actual_arrival_port_wid AS VARCHAR), '%Y%m%d') END AS DATE)
               AS container_arrival_date
    FROM containers
)
SELECT container_name, feed_arrival_date, container_arrival_date,
       CAST(date_diff('day', feed_arrival_date, container_arrival_date) AS INTEGER) AS days_apart,
       count(*) AS n
FROM feed JOIN cont ON cont.container_name = feed.container_number
WHERE feed_arrival_date IS NOT NULL AND container_arrival_date IS NOT NULL
  AND feed_arrival_date <> container_arrival_date
GROUP BY container_name, feed_arrival_date, container_arrival_date
