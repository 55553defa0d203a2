-- ERP transactions referenced by lines but missing from the transaction table.
SELECT l.transaction_id, count(*) AS n_rows, count(DISTINCT l.transaction_line_id) AS n_lines
FROM erp_lines l
WHERE NOT EXISTS (SELECT 1 FROM erp_transactions t WHERE t.transaction_id = l.transaction_id)
GROUP BY l.transaction_id
