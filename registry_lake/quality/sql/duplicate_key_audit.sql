-- uses: establishment_states
WITH repeated AS (
    SELECT snapshot_date, cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial,
        count(*) AS n_rows, count(DISTINCT sys_vlrhash) AS n_versions,
        max(sys_vlrhash) AS survivor_hash
    FROM silver_establishments GROUP BY ALL HAVING n_rows > 1
)
SELECT *, n_versions > 1 AND EXISTS (
    FROM establishment_states g
    WHERE g.cnpj_basico = r.cnpj_basico AND g.cnpj_ordem = r.cnpj_ordem AND g.cnpj_dv = r.cnpj_dv
        AND g.identificador_matriz_filial = r.identificador_matriz_filial
        AND g.sys_vlrhash = survivor_hash AND g.snapshot_date < r.snapshot_date
        AND r.snapshot_date <= coalesce(g.replaced_on, 'infinity')
) AS hides_update
FROM repeated r
