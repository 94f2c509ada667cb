-- uses: split_lines
WITH accepted AS (
    SELECT file_path, line_no, [
        nullif(if(field[1] = '"', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
        FOR field IN fields
    ] AS v
    FROM split_lines WHERE fields IS NOT NULL
    QUALIFY 30 = first_value(len(fields)) OVER (PARTITION BY file_path ORDER BY line_no)
)
SELECT file_path, line_no,
    v[1] AS cnpj_basico, v[2] AS cnpj_ordem, v[3] AS cnpj_dv, v[4] AS identificador_matriz_filial,
    v[5] AS nome_fantasia, v[6] AS situacao_cadastral, v[7] AS data_situacao_cadastral,
    v[8] AS motivo_situacao_cadastral, v[9] AS nome_cidade_exterior, v[10] AS codigo_pais,
    v[11] AS data_inicio_atividade, v[12] AS cnae_fiscal_principal,
    v[13] AS cnae_fiscal_secundaria, v[14] AS tipo_logradouro, v[15] AS logradouro,
    v[16] AS numero, v[17] AS complemento, v[18] AS bairro, v[19] AS cep, v[20] AS uf,
    v[21] AS idmunicipio, v[22] AS ddd_1, v[23] AS telefone_1, v[24] AS ddd_2,
    v[25] AS telefone_2, v[26] AS ddd_fax, v[27] AS fax, v[28] AS email,
    v[29] AS situacao_especial, v[30] AS data_situacao_especial
FROM accepted
