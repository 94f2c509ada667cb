-- Each company's lowest-numbered head office.
-- uses: located_gold
SELECT * FROM located_gold
WHERE identificador_matriz_filial = 'SIM' AND cnpj_completo IS NOT NULL AND cnpj_basico <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY cnpj_basico ORDER BY cnpj_ordem, cnpj_dv)
