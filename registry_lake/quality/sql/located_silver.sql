-- The silver establishments with their municipality code as a number.
-- uses: silver_establishments
SELECT *,
    CASE WHEN regexp_full_match(idmunicipio, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN try_cast(regexp_extract(idmunicipio, '[+-]?[0-9]+') AS BIGINT) END AS city
FROM silver_establishments
