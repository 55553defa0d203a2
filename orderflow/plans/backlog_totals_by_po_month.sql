-- Lines and ordered amount of the assembled backlog per PO creation month.
SELECT CAST(year(po_date) AS INTEGER) AS po_year, CAST(month(po_date) AS INTEGER) AS po_month,
       count(*) AS lines, sum(total_amount) AS amount
FROM __BACKLOG_LINES__ bl
GROUP BY 1, 2
