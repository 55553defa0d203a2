-- Age in days of each PO line's sales order and launch as of 2023-01-20.
WITH j AS (
    SELECT pl.po_item_wid,
           CAST(CASE WHEN so.created_at_wid_ct BETWEEN 10000101 AND 99991231
                     THEN try_strptime(CAST(so.created_at_wid_ct AS VARCHAR), '%Y%m%d') END AS DATE) AS so_date,
           CAST(CASE WHEN soi.bndl_fabric_selected_wid BETWEEN 10000101 AND 99991231
                     THEN try_strptime(CAST(soi.bndl_fabric_selected_wid AS VARCHAR), '%Y%m%d') END AS DATE) AS bndl_date
    FROM po_lines pl
    LEFT JOIN purchase_orders po ON pl.purchase_order_wid = po.purchase_order_wid
    LEFT JOIN sales_orders so ON po.order_wid = so.order_wid
    LEFT JOIN sales_order_items soi ON pl.sales_order_item_wid = soi.sales_order_item_wid
)
SELECT po_item_wid, so_date, bndl_date, coalesce(bndl_date, so_date) AS so_launch_date,
       CAST(date_diff('day', so_date, DATE '2023-01-20') AS INTEGER) AS so_date_diff,
       CAST(date_diff('day', coalesce(bndl_date, so_date), DATE '2023-01-20') AS INTEGER) AS so_launch_date_diff
FROM j
