-- Each snapshot's row with the greatest hash per key; id is the key as one value, if complete.
-- uses: silver_establishments
SELECT *,
    cnpj_basico || '/' || cnpj_ordem || '/' || cnpj_dv || '/' || identificador_matriz_filial AS id
FROM silver_establishments
QUALIFY 1 = row_number() OVER (
    PARTITION BY snapshot_date, cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial
    ORDER BY sys_vlrhash DESC)
