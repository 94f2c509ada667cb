-- uses: silver_establishments
SELECT DISTINCT ON (snapshot_date, sys_vlrhash) snapshot_date, sys_vlrhash,
    * EXCLUDE (snapshot_date, sys_vlrhash, sys_datimportacao, sys_datatualizacao)
FROM silver_establishments
