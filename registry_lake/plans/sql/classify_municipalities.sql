-- uses: municipality_states
WITH earlier_gold AS (
    SELECT * FROM municipality_states
    WHERE snapshot_date < (SELECT max(snapshot_date) FROM municipalities)
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
)
SELECT s.* EXCLUDE (snapshot_date),
    CASE WHEN g.id IS NULL THEN 'NOVO'
        WHEN g.sys_vlrhash = s.sys_vlrhash THEN 'TRATADO_ANTERIORMENTE'
        ELSE 'ATUALIZADO' END AS txtcontroleatualizacao
FROM silver_municipalities s
LEFT JOIN earlier_gold g USING (idmunicipio)
WHERE s.snapshot_date = (SELECT max(snapshot_date) FROM municipalities)
