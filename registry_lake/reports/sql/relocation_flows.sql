-- uses: establishment_survivors, gold_municipalities
WITH placed AS (
    SELECT id, snapshot_date,
        CASE WHEN regexp_full_match(idmunicipio, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN try_cast(regexp_extract(idmunicipio, '[+-]?[0-9]+') AS BIGINT) END AS to_id
    FROM establishment_survivors WHERE id IS NOT NULL
), flows AS (
    SELECT from_id, to_id, count(*) AS n_moves
    FROM (
        SELECT to_id, lag(to_id) OVER (PARTITION BY id ORDER BY snapshot_date) AS from_id
        FROM placed WHERE to_id IS NOT NULL
    )
    WHERE from_id <> to_id GROUP BY ALL
)
SELECT f.from_id, f.to_id, origin.txtmunicipio AS from_name, goal.txtmunicipio AS to_name,
    f.n_moves, f.n_moves - coalesce(back.n_moves, 0) AS net_moves
FROM flows f
LEFT JOIN flows back ON back.from_id = f.to_id AND back.to_id = f.from_id
LEFT JOIN gold_municipalities origin ON origin.idmunicipio = f.from_id
LEFT JOIN gold_municipalities goal ON goal.idmunicipio = f.to_id
