-- A late row that is not ignored is its key's last, so it can be applied in date order.
-- uses: establishment_survivors
WITH not_ignored AS (
    SELECT * FROM establishment_survivors
    QUALIFY id IS NULL OR dense_rank() OVER (ORDER BY snapshot_date) <> 2
        OR snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
), applied AS (
    SELECT * FROM not_ignored
    QUALIFY id IS NULL
        OR sys_vlrhash IS DISTINCT FROM lag(sys_vlrhash) OVER (PARTITION BY id ORDER BY snapshot_date)
), patched AS (
    SELECT arg_max(COLUMNS(* EXCLUDE (id, snapshot_date)), snapshot_date), count(*) AS n_writes
    FROM applied WHERE id IS NOT NULL GROUP BY id
)
SELECT * EXCLUDE (n_writes) REPLACE (if(n_writes > 1, sys_datimportacao, NULL) AS sys_datatualizacao)
FROM patched
UNION ALL
SELECT * EXCLUDE (id, snapshot_date) FROM applied WHERE id IS NULL
