-- uses: establishment_states, municipality_states, snapshot_steps
WITH cells AS (
    SELECT snapshot_date AS day, unnest(['SIM', 'NAO']) AS flag FROM snapshot_steps
), active AS (
    SELECT *,
        CASE WHEN regexp_full_match(idmunicipio, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN try_cast(regexp_extract(idmunicipio, '[+-]?[0-9]+') AS BIGINT) END AS city
    FROM establishment_states WHERE situacao_cadastral = 'ATIVA'
)
SELECT day AS snapshot_date, flag AS identificador_matriz_filial, count(city) AS quantidade,
    count(city) - lag(count(city)) OVER (PARTITION BY flag ORDER BY day) AS delta
FROM cells
LEFT JOIN municipality_states m ON txtmunicipio = 'SAO PAULO'
    AND m.snapshot_date <= day AND day < coalesce(m.replaced_on, 'infinity')
LEFT JOIN active e ON city = m.idmunicipio AND e.identificador_matriz_filial = flag
    AND e.snapshot_date <= day AND day < coalesce(e.replaced_on, 'infinity')
GROUP BY day, flag
