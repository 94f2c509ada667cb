-- Each company's distinct e-mail addresses and phone numbers.
-- uses: silver_establishments
SELECT cnpj_basico, [email] AS contact FROM silver_establishments
WHERE cnpj_basico <> '' AND contains(email, '@')
UNION
SELECT cnpj_basico, [ddd_1, telefone_1] FROM silver_establishments
WHERE cnpj_basico <> '' AND ddd_1 IS NOT NULL AND len(telefone_1) >= 8
    AND list_unique(string_split(telefone_1, '')) > 1
