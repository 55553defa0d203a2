-- Days from factory confirmation to actual factory finish per vendor (UTC calendar days);
-- each PO line of orders since 2020 counts once, however often its ERP line is repeated.
WITH erp AS (
    SELECT l.transaction_id, l.transaction_line_id, max(confirmation_date) AS confirmed,
           max(act_factory_finish_date) AS finished
    FROM erp_lines l
    WHERE l.transaction_line_id <> 0
      AND l.transaction_id IN (SELECT transaction_id FROM erp_transactions
                               WHERE transaction_type = 'Purchase Order')
    GROUP BY 1, 2
),
dated AS (
    SELECT po.vendor, date_diff('day', CAST(timezone('UTC', confirmed) AS DATE),
                                CAST(timezone('UTC', finished) AS DATE)) AS lead
    FROM po_lines pl
    JOIN purchase_orders po USING (purchase_order_wid)
    JOIN erp ON erp.transaction_id = po.erp_po_id AND erp.transaction_line_id = pl.po_line_number
    WHERE po.po_created_date_wid >= 20200101
)
SELECT vendor, count(*) AS lines, avg(lead) AS avg_lead_days, min(lead) AS min_lead_days,
       max(lead) AS max_lead_days
FROM dated
WHERE lead IS NOT NULL
GROUP BY vendor
