-- Open lines in scope of delivery planning, with their unshipped volume.
SELECT c.*,
       CAST(CASE WHEN carton_status IN ('PO Complete', 'PO Confirmed', 'PO Created')
                 THEN best_cbm ELSE 0 END AS DECIMAL(28, 4)) AS unshipped
FROM __CLASSIFIED__ c
WHERE restart_path IN ('Restart A', 'Restart B', 'Restart C')
  AND open_closed_orders = 'open_order'
  AND vendor NOT IN (SELECT value FROM backlog_config WHERE kind = 'exclude_vendor')
  AND so_status NOT IN ('cancellation', 'canceled')
  AND mto_dropship <> 'Dropship'
  AND so_date >= DATE '2022-01-01'
