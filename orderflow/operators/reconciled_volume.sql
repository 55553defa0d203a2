-- Shipped volume per PO item whose shipped units reconcile with the order.
WITH poi AS (SELECT po_item_wid, sum(quantity) AS po_units FROM po_lines GROUP BY po_item_wid),
fcs AS (SELECT po_item_wid, sum(quantity) AS fc_units, sum(unit_cbm) AS ext_cbm
        FROM container_details WHERE po_item_wid IS NOT NULL GROUP BY po_item_wid)
SELECT fcs.po_item_wid, fcs.ext_cbm
FROM fcs LEFT JOIN poi ON fcs.po_item_wid = poi.po_item_wid
WHERE NOT (poi.po_units IS NOT NULL AND fcs.fc_units IS NOT NULL AND poi.po_units <> fcs.fc_units)
