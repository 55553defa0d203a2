-- ERP purchase-order lines without header lines (line id 0) or other transaction types.
SELECT l.transaction_id, l.transaction_line_id,
       CAST(l.transaction_id AS VARCHAR) || '.' || CAST(l.transaction_line_id AS VARCHAR) AS line_key,
       l.act_factory_finish_date, l.confirmation_date, l.act_loading_date,
       l.carton_height, l.carton_length, l.carton_width, l.est_cbm, l.location_id,
       l.quantity_received_in_shipment, l.shipment_received
FROM erp_lines l
WHERE l.transaction_line_id <> 0
  AND l.transaction_id IN (SELECT transaction_id FROM erp_transactions
                           WHERE transaction_type = 'Purchase Order')
