-- Latest dated delivery per sales order and the number of undated delivery rows.
WITH dlv AS (
    SELECT d.*,
           CAST(CASE WHEN delivery_pod_wid BETWEEN 10000101 AND 99991231
                     THEN try_strptime(CAST(delivery_pod_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS pod_date
    FROM deliveries d
),
best AS (
    SELECT * FROM (
        SELECT order_wid, domestic_shipment_id, shipment_status, pod_date,
               row_number() OVER (PARTITION BY order_wid
                                  ORDER BY pod_date DESC, domestic_shipment_details_wid) AS rn
        FROM dlv WHERE pod_date IS NOT NULL) x
    WHERE rn = 1
),
undated AS (
    SELECT order_wid, count(*) FILTER (WHERE pod_date IS NULL) AS n FROM dlv GROUP BY order_wid
)
SELECT so.order_wid, b.domestic_shipment_id, b.shipment_status, b.pod_date,
       CAST(coalesce(u.n, 0) AS BIGINT) AS n_undated
FROM sales_orders so
LEFT JOIN best b ON b.order_wid = so.order_wid
LEFT JOIN undated u ON u.order_wid = so.order_wid
