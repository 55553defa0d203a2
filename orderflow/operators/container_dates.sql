-- Container milestone dates decoded from yyyyMMdd keys (0 or NULL gives NULL).
SELECT container_wid, container_name, container_tracking_id,
       CAST(CASE WHEN actual_departure_wid BETWEEN 10000101 AND 99991231
                 THEN try_strptime(CAST(actual_departure_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS actual_departure_date,
       CAST(CASE WHEN actual_arrival_port_wid BETWEEN 10000101 AND 99991231
                 THEN try_strptime(CAST(actual_arrival_port_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS actual_arrival_port_date,
       CAST(CASE WHEN actual_arrival_wh_wid BETWEEN 10000101 AND 99991231
                 THEN try_strptime(CAST(actual_arrival_wh_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS actual_arrival_wh_date
FROM containers
