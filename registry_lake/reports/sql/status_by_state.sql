-- uses: gold_establishments
SELECT uf, identificador_matriz_filial,
    count(*) FILTER (situacao_cadastral = 'NULA') AS nula,
    count(*) FILTER (situacao_cadastral = 'ATIVA') AS ativa,
    count(*) FILTER (situacao_cadastral = 'SUSPENSA') AS suspensa,
    count(*) FILTER (situacao_cadastral = 'INAPTA') AS inapta,
    count(*) FILTER (situacao_cadastral = 'ATIVA NAO REGULAR') AS ativa_nao_regular,
    count(*) FILTER (situacao_cadastral = 'BAIXADA') AS baixada,
    count(*) FILTER (situacao_cadastral = 'DESCONHECIDO') AS desconhecido,
    count(*) AS n_rows, ativa / n_rows AS active_share
FROM gold_establishments GROUP BY uf, identificador_matriz_filial
