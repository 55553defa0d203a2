-- Store order number per PO, preferring the one on its sales order.
SELECT po.purchase_order_wid, po.store_order_id AS so_num_ns,
       coalesce(so.store_order_id, po.store_order_id) AS so_num_co
FROM purchase_orders po
LEFT JOIN sales_orders so ON po.order_wid = so.order_wid
