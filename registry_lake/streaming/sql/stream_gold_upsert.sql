-- uses: establishment_survivors
SELECT * EXCLUDE (id, sys_datimportacao, sys_datatualizacao),
    min(snapshot_date) OVER (PARTITION BY id) AS first_seen
FROM establishment_survivors WHERE id IS NOT NULL
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
