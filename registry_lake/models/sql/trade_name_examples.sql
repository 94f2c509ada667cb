-- The companies and trade names that get a predicted division.
-- uses: silver_establishments
SELECT DISTINCT cnpj_basico, nome_fantasia,
    CASE WHEN regexp_full_match(cnae_fiscal_principal, '[0-9]{7}')
        THEN cnae_fiscal_principal[1:2] END AS division,
    regexp_matches(cnpj_basico, '[012]$') AS held_out
FROM silver_establishments
WHERE cnpj_basico <> '' AND nome_fantasia <> ''
