-- uses: head_offices
SELECT c.*, cnpj_completo AS head_office_cnpj, nome_fantasia AS head_office_name, uf AS head_office_uf
FROM (
    SELECT cnpj_basico, count(*) AS n_rows,
        count(*) FILTER (situacao_cadastral = 'ATIVA') AS n_active,
        count(DISTINCT uf) FILTER (situacao_cadastral = 'ATIVA') AS n_states,
        count(DISTINCT city) FILTER (situacao_cadastral = 'ATIVA') AS n_municipalities,
        min(data_inicio_atividade) AS first_opened
    FROM located_gold WHERE cnpj_completo IS NOT NULL AND cnpj_basico <> '' GROUP BY ALL
) c LEFT JOIN head_offices USING (cnpj_basico)
