-- Assembled backlog at PO-line grain: every PO line of a PO created in 2020 or
-- later, with the latest delivery of its sales order.
WITH flagged AS (
    SELECT DISTINCT purchase_order_wid
    FROM po_lines
    WHERE sales_order_item_wid IS NULL
      AND year(CASE WHEN created_at_wid BETWEEN 10000101 AND 99991231
                    THEN try_strptime(CAST(created_at_wid AS VARCHAR), '%Y%m%d') END) >= 2020
),
hdr AS (
    SELECT po.*,
           CAST(CASE WHEN po.po_created_date_wid BETWEEN 10000101 AND 99991231
                     THEN try_strptime(CAST(po.po_created_date_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS po_date,
           CASE WHEN f.purchase_order_wid IS NULL THEN 'std'
                WHEN po.store_order_id IS NULL OR po.store_order_id LIKE '9%'
                     OR po.store_order_id LIKE 'H%' THEN 'non_std'
                WHEN po.store_order_id LIKE '1%' THEN 'miss_soi_wid'
                ELSE left(po.store_order_id, 1) END AS std_index
    FROM purchase_orders po
    LEFT JOIN flagged f ON po.purchase_order_wid = f.purchase_order_wid
),
dlv AS (
    SELECT d.*,
           CAST(CASE WHEN delivery_pod_wid BETWEEN 10000101 AND 99991231
                     THEN try_strptime(CAST(delivery_pod_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS pod_date
    FROM deliveries d
),
latest AS (
    SELECT order_wid, delivery_pod_wid FROM (
        SELECT order_wid, delivery_pod_wid,
               row_number() OVER (PARTITION BY order_wid
                                  ORDER BY pod_date DESC NULLS FIRST,
                                           delivery_pod_wid DESC NULLS FIRST) AS rn
        FROM dlv) x
    WHERE rn = 1
),
fcs AS (
    SELECT po_item_wid, sum(quantity) AS fc_units, sum(unit_cbm) AS ext_cbm
    FROM container_details WHERE po_item_wid IS NOT NULL GROUP BY po_item_wid
),
poi AS (SELECT po_item_wid, sum(quantity) AS po_units FROM po_lines GROUP BY po_item_wid),
vol AS (
    SELECT fcs.po_item_wid, fcs.ext_cbm
    FROM fcs LEFT JOIN poi ON fcs.po_item_wid = poi.po_item_wid
    WHERE NOT (poi.po_units IS NOT NULL AND fcs.fc_units IS NOT NULL
               AND poi.po_units <> fcs.fc_units)
),
tl AS (
    SELECT l.* FROM erp_lines l
    WHERE l.transaction_line_id <> 0
      AND l.transaction_id IN (SELECT transaction_id FROM erp_transactions
                               WHERE transaction_type = 'Purchase Order')
),
feed AS (
    SELECT * FROM carrier_feed
    WHERE delivered_at = (SELECT max(delivered_at) FROM carrier_feed)
)
SELECT pl.po_item_wid, pl.purchase_order_wid, h.po_number, pl.po_line_number, h.vendor,
       h.status AS po_status, h.factory_status,
       h.store_order_id AS so_num_ns,
       coalesce(so.store_order_id, h.store_order_id) AS so_num_co,
       so.status AS so_status, h.std_index, soi.fulfillment_classification, soi.sku,
       mh.mto_dropship, h.po_date,
       CAST(CASE WHEN so.created_at_wid_ct BETWEEN 10000101 AND 99991231
                 THEN try_strptime(CAST(so.created_at_wid_ct AS VARCHAR), '%Y%m%d') END AS DATE) AS so_date,
       CAST(CASE WHEN soi.bndl_fabric_selected_wid BETWEEN 10000101 AND 99991231
                 THEN try_strptime(CAST(soi.bndl_fabric_selected_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS bndl_date,
       coalesce(bndl_date, so_date) AS so_launch_date,
       tl.confirmation_date, tl.act_factory_finish_date, tl.act_loading_date, tl.est_cbm,
       CAST(CASE WHEN c.actual_departure_wid BETWEEN 10000101 AND 99991231
                 THEN try_strptime(CAST(c.actual_departure_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS actual_departure_date,
       CAST(CASE WHEN c.actual_arrival_port_wid BETWEEN 10000101 AND 99991231
                 THEN try_strptime(CAST(c.actual_arrival_port_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS actual_arrival_port_date,
       CAST(CASE WHEN c.actual_arrival_wh_wid BETWEEN 10000101 AND 99991231
                 THEN try_strptime(CAST(c.actual_arrival_wh_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS actual_arrival_wh_date,
       ld.delivery_pod_wid, pl.container_name,
       nullif(fp.container_number, '') AS flexport_container_number,
       nullif(fp.departure_port_actual_departure_date, '') AS departure_port_actual_departure_date,
       nullif(fp.arrival_port_actual_arrival_date, '') AS arrival_port_actual_arrival_date,
       nullif(fp.arrival_port_actual_departure_date, '') AS arrival_port_actual_departure_date,
       nullif(fp.destination_actual_arrival_date, '') AS destination_actual_arrival_date,
       nullif(fp.house_bill_of_lading_release_date, '') AS house_bill_of_lading_release_date,
       pl.quantity AS comp_qty, pl.total_amount, vol.ext_cbm AS cbm, so.email, so.shipping_zip
FROM po_lines pl
JOIN hdr h ON pl.purchase_order_wid = h.purchase_order_wid AND year(h.po_date) >= 2020
LEFT JOIN sales_orders so ON h.order_wid = so.order_wid
LEFT JOIN sales_order_items soi ON pl.sales_order_item_wid = soi.sales_order_item_wid
LEFT JOIN merch_hierarchy mh ON soi.sku = mh.clean_sku
LEFT JOIN containers c ON c.container_name = pl.container_name
LEFT JOIN feed fp ON fp.container_number = pl.container_name
LEFT JOIN tl ON h.erp_po_id = tl.transaction_id AND pl.po_line_number = tl.transaction_line_id
LEFT JOIN latest ld ON so.order_wid = ld.order_wid
LEFT JOIN vol ON pl.po_item_wid = vol.po_item_wid
