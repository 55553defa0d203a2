-- SKUs listed more than once in the merchandise hierarchy.
SELECT clean_sku, count(*) AS n_rows, count(DISTINCT mto_dropship) AS n_mto,
       bool_or(mto_dropship IS NULL) AS has_null_mto
FROM merch_hierarchy GROUP BY clean_sku HAVING count(*) >= 2
