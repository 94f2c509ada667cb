-- Active gold establishments per municipality number and well-formed main activity.
-- uses: located_gold
SELECT city, cnae_fiscal_principal AS code, count(*) AS n
FROM located_gold
WHERE situacao_cadastral = 'ATIVA' AND city IS NOT NULL AND regexp_full_match(code, '[0-9]{7}')
GROUP BY ALL
