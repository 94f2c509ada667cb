-- uses: silver_establishments
WITH variants AS (
    SELECT * EXCLUDE (snapshot_date, sys_datimportacao, sys_datatualizacao, cnpj_completo),
        min(snapshot_date) AS first_day, max(snapshot_date) AS last_day
    FROM silver_establishments WHERE cnpj_completo IS NOT NULL GROUP BY ALL
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial, sys_vlrhash,
    count(*) AS n_variants,
    concat_ws(',',
        if(count(DISTINCT [nome_fantasia]) > 1, 'nome_fantasia', NULL),
        if(count(DISTINCT [situacao_cadastral]) > 1, 'situacao_cadastral', NULL),
        if(count(DISTINCT [data_situacao_cadastral]) > 1, 'data_situacao_cadastral', NULL),
        if(count(DISTINCT [motivo_situacao_cadastral]) > 1, 'motivo_situacao_cadastral', NULL),
        if(count(DISTINCT [nome_cidade_exterior]) > 1, 'nome_cidade_exterior', NULL),
        if(count(DISTINCT [codigo_pais]) > 1, 'codigo_pais', NULL),
        if(count(DISTINCT [data_inicio_atividade]) > 1, 'data_inicio_atividade', NULL),
        if(count(DISTINCT [cnae_fiscal_principal]) > 1, 'cnae_fiscal_principal', NULL),
        if(count(DISTINCT [cnae_fiscal_secundaria]) > 1, 'cnae_fiscal_secundaria', NULL),
        if(count(DISTINCT [tipo_logradouro]) > 1, 'tipo_logradouro', NULL),
        if(count(DISTINCT [logradouro]) > 1, 'logradouro', NULL),
        if(count(DISTINCT [numero]) > 1, 'numero', NULL),
        if(count(DISTINCT [complemento]) > 1, 'complemento', NULL),
        if(count(DISTINCT [bairro]) > 1, 'bairro', NULL),
        if(count(DISTINCT [cep]) > 1, 'cep', NULL),
        if(count(DISTINCT [uf]) > 1, 'uf', NULL),
        if(count(DISTINCT [idmunicipio]) > 1, 'idmunicipio', NULL),
        if(count(DISTINCT [ddd_1]) > 1, 'ddd_1', NULL),
        if(count(DISTINCT [telefone_1]) > 1, 'telefone_1', NULL),
        if(count(DISTINCT [ddd_2]) > 1, 'ddd_2', NULL),
        if(count(DISTINCT [telefone_2]) > 1, 'telefone_2', NULL),
        if(count(DISTINCT [ddd_fax]) > 1, 'ddd_fax', NULL),
        if(count(DISTINCT [fax]) > 1, 'fax', NULL),
        if(count(DISTINCT [email]) > 1, 'email', NULL),
        if(count(DISTINCT [situacao_especial]) > 1, 'situacao_especial', NULL),
        if(count(DISTINCT [data_situacao_especial]) > 1, 'data_situacao_especial', NULL)
    ) AS differing_columns,
    min(first_day) AS first_snapshot, max(last_day) AS last_snapshot
FROM variants GROUP BY ALL HAVING n_variants > 1
