-- uses: located_gold, gold_municipalities
SELECT m.idmunicipio, txtmunicipio,
    count(*) FILTER (identificador_matriz_filial = 'SIM') AS head_offices,
    count(*) FILTER (identificador_matriz_filial = 'NAO') AS branches,
    rank() OVER (ORDER BY count(city) DESC) AS city_rank
FROM gold_municipalities m
LEFT JOIN located_gold ON city = m.idmunicipio AND situacao_cadastral = 'ATIVA'
WHERE m.idmunicipio IS NOT NULL
GROUP BY m.idmunicipio, txtmunicipio
