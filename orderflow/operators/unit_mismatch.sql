-- PO items whose shipped units differ from the ordered units.
WITH poi AS (SELECT po_item_wid, sum(quantity) AS po_units FROM po_lines GROUP BY po_item_wid),
fcs AS (SELECT po_item_wid, sum(quantity) AS fc_units FROM container_details
        WHERE po_item_wid IS NOT NULL GROUP BY po_item_wid)
SELECT poi.po_item_wid, CAST(poi.po_units AS BIGINT) AS po_units,
       CAST(fcs.fc_units AS BIGINT) AS fc_units,
       CAST(fcs.fc_units - poi.po_units AS BIGINT) AS diff
FROM poi JOIN fcs ON poi.po_item_wid = fcs.po_item_wid
WHERE poi.po_units <> fcs.fc_units
