-- PO lines with a container but without any container shipment row.
SELECT pl.po_item_wid, pl.purchase_order_wid, pl.container_name, pl.quantity
FROM po_lines pl
WHERE pl.container_name IS NOT NULL AND pl.container_name <> ''
  AND NOT EXISTS (SELECT 1 FROM container_details cd WHERE cd.po_item_wid = pl.po_item_wid)
