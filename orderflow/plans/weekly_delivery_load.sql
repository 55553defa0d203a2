-- Expected deliveries per planning path and Monday-starting week of the delivery plan.
SELECT restart_path, CAST(date_trunc('week', exp_deliv_date) AS DATE) AS delivery_week,
       count(*) AS lines, sum(unshipped) AS unshipped_volume,
       count(DISTINCT container_name) AS containers
FROM __RESTART_PLAN__ p
GROUP BY 1, 2
