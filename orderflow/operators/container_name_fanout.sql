-- Container names held by two or more container records.
SELECT container_name, count(*) AS n_keys, min(container_wid) AS first_wid,
       max(container_wid) AS last_wid
FROM containers GROUP BY container_name HAVING count(*) >= 2
