-- uses: raw_values
WITH judged AS (
    SELECT snapshot_date, column_name, value, count(value) AS n, value IS NOT NULL AND CASE
        WHEN column_name LIKE 'data%' THEN NOT regexp_full_match(value, '[0-9]{8}')
            OR value < '0001' OR try_strptime(value, '%Y%m%d') IS NULL
        WHEN column_name = 'situacao_cadastral' THEN value NOT IN ('01', '02', '03', '04', '05', '08')
        WHEN column_name = 'identificador_matriz_filial' THEN value NOT IN ('1', '2')
        ELSE NOT regexp_matches(value, '[0-9]') END AS lost
    FROM raw_values
    WHERE regexp_matches(column_name, '^(data|cnpj|telefone)_')
        OR column_name IN ('cep', 'fax', 'situacao_cadastral', 'identificador_matriz_filial')
    GROUP BY snapshot_date, column_name, value
)
SELECT snapshot_date, column_name, sum(n)::BIGINT AS n_filled, sum(if(lost, n, 0))::BIGINT AS n_lost,
    first(value ORDER BY n DESC, value) FILTER (lost) AS top_lost_value
FROM judged GROUP BY ALL
