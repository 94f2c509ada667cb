-- uses: located_gold, gold_municipalities
SELECT if(regexp_full_match(uf, '[A-Z]{2}'), uf, 'ND') AS uf, cnpj_completo,
    identificador_matriz_filial, nome_fantasia, data_inicio_atividade, cnae_fiscal_principal,
    tipo_logradouro, logradouro, numero, complemento, bairro, cep, txtmunicipio
FROM located_gold LEFT JOIN gold_municipalities m ON city = m.idmunicipio
WHERE situacao_cadastral = 'ATIVA'
