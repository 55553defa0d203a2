-- Shipped PO items without a PO line.
SELECT cd.po_item_wid, count(*) AS n_rows, CAST(sum(cd.quantity) AS BIGINT) AS fc_units,
       sum(cd.unit_cbm) AS volume
FROM container_details cd
WHERE cd.po_item_wid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM po_lines pl WHERE pl.po_item_wid = cd.po_item_wid)
GROUP BY cd.po_item_wid
