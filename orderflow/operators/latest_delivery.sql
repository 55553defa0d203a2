-- Most recent delivery per sales order; an undated shipment counts as most recent.
WITH dlv AS (
    SELECT d.*,
           CAST(CASE WHEN delivery_pod_wid BETWEEN 10000101 AND 99991231
                     THEN try_strptime(CAST(delivery_pod_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS pod_date,
           row_number() OVER (PARTITION BY order_wid ORDER BY
               CAST(CASE WHEN delivery_pod_wid BETWEEN 10000101 AND 99991231
                         THEN try_strptime(CAST(delivery_pod_wid AS VARCHAR), '%Y%m%d') END AS DATE)
               DESC NULLS FIRST, domestic_shipment_details_wid) AS rn
    FROM deliveries d
)
SELECT so.order_wid, d.domestic_shipment_id, d.domestic_shipment_name, d.shipment_status,
       d.delivery_pod_wid, d.pod_date
FROM sales_orders so
LEFT JOIN dlv d ON d.order_wid = so.order_wid AND d.rn = 1
