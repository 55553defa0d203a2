-- Lines, amount and distinct PO lines per deciding exception rule.
SELECT CAST(exception_rule AS INTEGER) AS rule,
       CASE WHEN exception_rule IN (1, 2, 9, 11) THEN 'OK' ELSE 'Exception' END AS exception_flag,
       count(*) AS lines, sum(total_amount) AS amount, count(DISTINCT po_item_wid) AS po_lines
FROM __CLASSIFIED__ c
GROUP BY 1, 2
