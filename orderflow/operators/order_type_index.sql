-- Order-type index of every PO from its store order number.
WITH flagged AS (
    SELECT DISTINCT purchase_order_wid
    FROM po_lines
    WHERE sales_order_item_wid IS NULL
      AND year(CASE WHEN created_at_wid BETWEEN 10000101 AND 99991231
                    THEN try_strptime(CAST(created_at_wid AS VARCHAR), '%Y%m%d') END) >= 2020
)
SELECT po.purchase_order_wid,
       CASE WHEN f.purchase_order_wid IS NULL THEN 'std'
            WHEN po.store_order_id IS NULL OR po.store_order_id LIKE '9%'
                 OR po.store_order_id LIKE 'H%' THEN 'non_std'
            WHEN po.store_order_id LIKE '1%' THEN 'miss_soi_wid'
            ELSE left(po.store_order_id, 1) END AS std_index
FROM purchase_orders po
LEFT JOIN flagged f ON po.purchase_order_wid = f.purchase_order_wid
