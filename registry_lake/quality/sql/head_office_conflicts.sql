-- uses: gold_establishments
SELECT cnpj_basico, count(DISTINCT (cnpj_ordem, cnpj_dv)) AS n_establishments,
    count(*) FILTER (identificador_matriz_filial = 'SIM') AS n_head_offices,
    count(*) - n_establishments AS n_double_counted
FROM gold_establishments WHERE cnpj_completo IS NOT NULL AND cnpj_basico <> ''
GROUP BY cnpj_basico HAVING n_head_offices <> 1 OR n_double_counted > 0
