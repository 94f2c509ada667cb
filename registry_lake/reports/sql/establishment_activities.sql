-- uses: gold_establishments
SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial,
    trim(item, ' ') AS cnae, cnae IS NOT DISTINCT FROM cnae_fiscal_principal AS is_main
FROM (
    SELECT *,
        unnest(list_concat([cnae_fiscal_principal], string_split(cnae_fiscal_secundaria, ','))) AS item
    FROM gold_establishments WHERE cnpj_completo IS NOT NULL
)
WHERE regexp_full_match(cnae, '[0-9]{7}')
