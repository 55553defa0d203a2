-- Goods still on their way for cancelled sales orders, each PO line with its furthest status.
WITH places AS (
    SELECT * FROM (VALUES ('At GTZ', 1), ('At Drayage Partner', 2), ('At Arrival Port', 3), ('On Water', 4),
                          ('PO Complete', 5), ('PO Confirmed', 6), ('PO Created', 7)) v(label, place)
),
r AS (
    SELECT c.*, row_number() OVER (PARTITION BY po_item_wid ORDER BY place NULLS LAST) AS rn
    FROM __CLASSIFIED__ c LEFT JOIN places ON carton_status = label
    WHERE so_status IN ('cancellation', 'canceled')
      AND factory_status IS DISTINCT FROM 'Cancellation' AND carton_status IS DISTINCT FROM 'Delivered'
)
SELECT sku, carton_status, count(*) AS lines, CAST(sum(comp_qty) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(28, 4)) AS amount
FROM r WHERE rn = 1 GROUP BY sku, carton_status
