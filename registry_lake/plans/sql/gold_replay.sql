-- uses: gold_establishments
SELECT * FROM gold_establishments
UNION ALL
SELECT * EXCLUDE (id, snapshot_date)
    REPLACE (sys_datimportacao + INTERVAL 31 DAY AS sys_datimportacao)
FROM establishment_survivors
WHERE id IS NULL AND snapshot_date = (SELECT max(snapshot_date) FROM establishments)
