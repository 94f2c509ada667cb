-- Grows each frequent set by one larger code, within each company that holds the set.
-- uses: silver_establishments
WITH RECURSIVE contents AS (
    SELECT DISTINCT cnpj_basico, trim(item, ' ') AS code
    FROM (
        SELECT cnpj_basico, unnest(
            list_concat([cnae_fiscal_principal], string_split(cnae_fiscal_secundaria, ','))) AS item
        FROM silver_establishments WHERE cnpj_basico <> ''
    )
    WHERE regexp_full_match(code, '[0-9]{7}')
), baskets AS (
    SELECT count(DISTINCT cnpj_basico) AS n FROM contents
), holders AS (
    SELECT cnpj_basico, code AS codes, 1 AS n_codes FROM contents
    UNION ALL
    SELECT cnpj_basico, codes || ',' || code, n_codes + 1
    FROM holders JOIN contents USING (cnpj_basico)
    WHERE n_codes < 4 AND code > right(codes, 7)
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= greatest(5, (FROM baskets) / 1000)
)
SELECT codes, n_codes, count(*) AS n_companies, count(*) / (FROM baskets) AS support
FROM holders WHERE n_codes > 1 GROUP BY codes, n_codes
