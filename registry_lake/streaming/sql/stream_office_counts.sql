-- uses: stream_gold_upsert, gold_municipalities
SELECT idmunicipio, identificador_matriz_filial, txtmunicipio, count(*) AS quantidade
FROM (
    SELECT identificador_matriz_filial,
        CASE WHEN regexp_full_match(idmunicipio, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN try_cast(regexp_extract(idmunicipio, '[+-]?[0-9]+') AS BIGINT) END AS city
    FROM stream_gold_upsert WHERE situacao_cadastral = 'ATIVA'
) JOIN gold_municipalities ON city = idmunicipio
GROUP BY ALL
