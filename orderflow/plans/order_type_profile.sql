-- Lines per order-type index in the assembled backlog and in the detail report.
SELECT 'assembled' AS stage, std_index, count(*) AS n FROM __CLASSIFIED__ c GROUP BY std_index
UNION ALL
SELECT 'report' AS stage, std_index, count(*) AS n FROM __BACKLOG_DETAIL_ROWS__ r GROUP BY std_index
