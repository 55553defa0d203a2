-- Lines per carton status in the assembled backlog and in the detail report.
SELECT 'assembled' AS stage, carton_status, count(*) AS n FROM __CLASSIFIED__ c GROUP BY carton_status
UNION ALL
SELECT 'report' AS stage, carton_status, count(*) AS n FROM __BACKLOG_DETAIL_ROWS__ r GROUP BY carton_status
