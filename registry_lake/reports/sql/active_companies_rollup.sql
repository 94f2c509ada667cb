-- uses: gold_establishments
SELECT CASE grouping(uf, division) WHEN 0 THEN 'division' WHEN 1 THEN 'state'
        ELSE 'total' END AS level,
    uf, division, count(*) AS n_establishments,
    count(*) FILTER (identificador_matriz_filial = 'SIM') AS head_offices,
    count(DISTINCT nullif(cnpj_basico, '')) AS n_companies
FROM (
    SELECT *, CASE WHEN regexp_full_match(cnae_fiscal_principal, '[0-9]{7}')
        THEN cnae_fiscal_principal[1:2] END AS division
    FROM gold_establishments WHERE situacao_cadastral = 'ATIVA'
)
GROUP BY ROLLUP (uf, division)
