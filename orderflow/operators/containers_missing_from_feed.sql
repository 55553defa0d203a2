-- Container names on PO lines that the newest feed delivery does not report.
SELECT pl.container_name, count(*) AS n_lines
FROM po_lines pl
WHERE pl.container_name IS NOT NULL AND pl.container_name <> ''
  AND pl.container_name NOT IN (
      SELECT container_number FROM carrier_feed
      WHERE delivered_at = (SELECT max(delivered_at) FROM carrier_feed))
GROUP BY pl.container_name
