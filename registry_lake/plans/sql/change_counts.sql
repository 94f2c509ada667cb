-- uses: establishment_survivors, municipality_survivors
WITH raw AS (
    SELECT 'establishments' AS table_name, snapshot_date, count(*) AS n_rows
    FROM establishments GROUP BY ALL
    UNION ALL
    SELECT 'municipalities', snapshot_date, count(*) FROM municipalities GROUP BY ALL
), kept AS (
    SELECT 'establishments' AS table_name, snapshot_date, id, sys_vlrhash FROM establishment_survivors
    UNION ALL
    SELECT 'municipalities', snapshot_date, id, sys_vlrhash FROM municipality_survivors
), met AS (
    SELECT kept.*, earlier.sys_vlrhash AS stored_hash
    FROM kept ASOF LEFT JOIN kept earlier ON kept.table_name = earlier.table_name
        AND kept.id = earlier.id AND kept.snapshot_date > earlier.snapshot_date
)
SELECT table_name, snapshot_date, n_rows,
    n_rows - count(*) AS n_dropped,
    count(*) FILTER (stored_hash IS NULL) AS n_new,
    count(*) FILTER (stored_hash <> sys_vlrhash) AS n_updated,
    count(*) FILTER (stored_hash = sys_vlrhash) AS n_unchanged,
    count(*) FILTER (id IS NULL) AS n_null_key,
    (sum(n_new) OVER (PARTITION BY table_name ORDER BY snapshot_date))::BIGINT AS gold_rows
FROM met JOIN raw USING (table_name, snapshot_date)
GROUP BY table_name, snapshot_date, n_rows
