-- uses: establishment_states
WITH earlier_gold AS (
    SELECT * FROM establishment_states
    WHERE snapshot_date < (SELECT max(snapshot_date) FROM establishments)
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
)
SELECT s.* EXCLUDE (snapshot_date),
    CASE WHEN g.id IS NULL THEN 'NOVO'
        WHEN g.sys_vlrhash = s.sys_vlrhash THEN 'TRATADO_ANTERIORMENTE'
        ELSE 'ATUALIZADO' END AS txtcontroleatualizacao
FROM silver_establishments s
LEFT JOIN earlier_gold g USING (cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial)
WHERE s.snapshot_date = (SELECT max(snapshot_date) FROM establishments)
