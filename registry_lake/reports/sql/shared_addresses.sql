-- uses: addressed_gold
SELECT cep, numero, count(DISTINCT cnpj_basico) AS n_companies, count(*) AS n_establishments,
    count(DISTINCT email) FILTER (contains(email, '@')) AS n_emails
FROM addressed_gold WHERE situacao_cadastral = 'ATIVA'
GROUP BY ALL HAVING n_companies >= 2
