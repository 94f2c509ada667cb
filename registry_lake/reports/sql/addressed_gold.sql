-- The gold establishments that name a company and a building.
-- uses: gold_establishments
SELECT * FROM gold_establishments
WHERE cnpj_basico <> '' AND len(cep) = 8 AND cep <> '00000000' AND regexp_matches(numero, '[0-9]')
