-- The cleaned establishment rows of all snapshots. DuckDB does not upper-case 'ß' to 'SS' itself.
WITH cleaned AS (
    SELECT
        regexp_replace(cnpj_basico, '[^0-9]', '', 'g') AS cnpj_basico,
        regexp_replace(cnpj_ordem, '[^0-9]', '', 'g') AS cnpj_ordem,
        regexp_replace(cnpj_dv, '[^0-9]', '', 'g') AS cnpj_dv,
        if(identificador_matriz_filial = '1', 'SIM', 'NAO') AS identificador_matriz_filial,
        trim(upper(replace(nome_fantasia, 'ß', 'SS')), ' ') AS nome_fantasia,
        CASE situacao_cadastral
            WHEN '01' THEN 'NULA' WHEN '02' THEN 'ATIVA' WHEN '03' THEN 'SUSPENSA'
            WHEN '04' THEN 'INAPTA' WHEN '05' THEN 'ATIVA NAO REGULAR' WHEN '08' THEN 'BAIXADA'
            ELSE 'DESCONHECIDO' END AS situacao_cadastral,
        CASE WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}')
            AND data_situacao_cadastral >= '0001'
            THEN try_strptime(data_situacao_cadastral, '%Y%m%d')::DATE END AS data_situacao_cadastral,
        trim(upper(replace(motivo_situacao_cadastral, 'ß', 'SS')), ' ') AS motivo_situacao_cadastral,
        trim(upper(replace(nome_cidade_exterior, 'ß', 'SS')), ' ') AS nome_cidade_exterior,
        trim(upper(replace(codigo_pais, 'ß', 'SS')), ' ') AS codigo_pais,
        CASE WHEN regexp_full_match(data_inicio_atividade, '[0-9]{8}')
            AND data_inicio_atividade >= '0001'
            THEN try_strptime(data_inicio_atividade, '%Y%m%d')::DATE END AS data_inicio_atividade,
        trim(upper(replace(cnae_fiscal_principal, 'ß', 'SS')), ' ') AS cnae_fiscal_principal,
        trim(upper(replace(cnae_fiscal_secundaria, 'ß', 'SS')), ' ') AS cnae_fiscal_secundaria,
        trim(upper(replace(tipo_logradouro, 'ß', 'SS')), ' ') AS tipo_logradouro,
        trim(upper(replace(logradouro, 'ß', 'SS')), ' ') AS logradouro,
        trim(upper(replace(numero, 'ß', 'SS')), ' ') AS numero,
        trim(upper(replace(complemento, 'ß', 'SS')), ' ') AS complemento,
        trim(upper(replace(bairro, 'ß', 'SS')), ' ') AS bairro,
        regexp_replace(cep, '[^0-9]', '', 'g') AS cep,
        trim(upper(replace(uf, 'ß', 'SS')), ' ') AS uf,
        trim(upper(replace(idmunicipio, 'ß', 'SS')), ' ') AS idmunicipio,
        trim(upper(replace(ddd_1, 'ß', 'SS')), ' ') AS ddd_1,
        regexp_replace(telefone_1, '[^0-9]', '', 'g') AS telefone_1,
        trim(upper(replace(ddd_2, 'ß', 'SS')), ' ') AS ddd_2,
        regexp_replace(telefone_2, '[^0-9]', '', 'g') AS telefone_2,
        trim(upper(replace(ddd_fax, 'ß', 'SS')), ' ') AS ddd_fax,
        regexp_replace(fax, '[^0-9]', '', 'g') AS fax,
        trim(upper(replace(email, 'ß', 'SS')), ' ') AS email,
        trim(upper(replace(situacao_especial, 'ß', 'SS')), ' ') AS situacao_especial,
        CASE WHEN regexp_full_match(data_situacao_especial, '[0-9]{8}')
            AND data_situacao_especial >= '0001'
            THEN try_strptime(data_situacao_especial, '%Y%m%d')::DATE END AS data_situacao_especial,
        snapshot_date
    FROM establishments
), identified AS (
    SELECT *,
        cnpj_basico[1:2] || '.' || cnpj_basico[3:5] || '.' || cnpj_basico[6:8]
            || '/' || cnpj_ordem || '-' || cnpj_dv AS cnpj_completo
    FROM cleaned
)
SELECT * EXCLUDE (snapshot_date),
    snapshot_date + INTERVAL 8 HOUR AS sys_datimportacao,
    NULL::TIMESTAMP AS sys_datatualizacao,
    sha256(concat_ws('||', *COLUMNS(* EXCLUDE (snapshot_date)))) AS sys_vlrhash,
    snapshot_date
FROM identified
