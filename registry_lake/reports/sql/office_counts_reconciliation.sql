-- uses: located_gold, gold_municipalities
WITH latest AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, list(identificador_matriz_filial) AS flags
    FROM silver_establishments
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM establishments)
    GROUP BY ALL
)
SELECT identificador_matriz_filial, count(*) AS quantidade,
    count(*) FILTER (list_contains(flags, identificador_matriz_filial)) AS n_listed,
    count(*) FILTER (NOT list_contains(flags, identificador_matriz_filial)) AS n_flag_changed,
    count(*) FILTER (flags IS NULL AND cnpj_completo IS NOT NULL) AS n_vanished,
    count(*) FILTER (cnpj_completo IS NULL) AS n_incomplete_key
FROM located_gold LEFT JOIN latest USING (cnpj_basico, cnpj_ordem, cnpj_dv)
WHERE situacao_cadastral = 'ATIVA'
    AND city IN (SELECT idmunicipio FROM gold_municipalities WHERE txtmunicipio = 'SAO PAULO')
GROUP BY ALL
