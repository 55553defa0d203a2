-- First and last expected delivery of each sales order, with its open lines that have no plan.
WITH plan AS (SELECT po_item_wid, exp_deliv_date FROM __RESTART_PLAN__ p),
owner AS (
    SELECT DISTINCT l.po_item_wid, o.order_wid
    FROM po_lines l JOIN purchase_orders o ON l.purchase_order_wid = o.purchase_order_wid
),
open_lines AS (
    SELECT order_wid, count(DISTINCT c.po_item_wid) AS n
    FROM __CLASSIFIED__ c JOIN owner ON c.po_item_wid = owner.po_item_wid
    WHERE open_closed_orders = 'open_order' GROUP BY order_wid
),
planned AS (
    SELECT order_wid, count(DISTINCT plan.po_item_wid) AS n, min(exp_deliv_date) AS first_deliv_date,
           max(exp_deliv_date) AS last_deliv_date
    FROM plan JOIN owner ON plan.po_item_wid = owner.po_item_wid GROUP BY order_wid
)
SELECT s.order_wid, s.store_order_id, s.multifactory, open_lines.n AS open_lines, planned.n AS planned_lines,
       open_lines.n - planned.n AS unplanned_lines, first_deliv_date, last_deliv_date
FROM planned JOIN open_lines USING (order_wid)
JOIN (SELECT DISTINCT order_wid, store_order_id, multifactory FROM sales_orders) s USING (order_wid)
