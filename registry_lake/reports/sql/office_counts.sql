-- uses: located_gold, gold_municipalities
SELECT identificador_matriz_filial, count(*) AS quantidade
FROM located_gold
WHERE situacao_cadastral = 'ATIVA'
    AND city IN (SELECT idmunicipio FROM gold_municipalities WHERE txtmunicipio = 'SAO PAULO')
GROUP BY ALL
