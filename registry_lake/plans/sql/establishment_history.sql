-- uses: establishment_survivors
SELECT * EXCLUDE (id, snapshot_date, sys_datimportacao, sys_datatualizacao),
    (row_number() OVER versions)::INTEGER AS version,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT * FROM establishment_survivors WHERE id IS NOT NULL
    QUALIFY sys_vlrhash IS DISTINCT FROM lag(sys_vlrhash) OVER (PARTITION BY id ORDER BY snapshot_date)
)
WINDOW versions AS (PARTITION BY id ORDER BY snapshot_date)
