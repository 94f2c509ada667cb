-- uses: located_gold, gold_municipalities
SELECT e.idmunicipio,
    CASE WHEN e.idmunicipio IS NULL OR e.idmunicipio = '' THEN 'missing'
        WHEN city IS NULL THEN 'not_numeric' ELSE 'unknown_code' END AS reason,
    count(*) AS n_rows, count(*) FILTER (situacao_cadastral = 'ATIVA') AS n_active
FROM located_gold e ANTI JOIN gold_municipalities m ON city = m.idmunicipio
GROUP BY ALL
