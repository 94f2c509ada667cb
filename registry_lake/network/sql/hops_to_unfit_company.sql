-- uses: company_links
WITH RECURSIVE reached (cnpj_basico, hops, nearest_unfit) USING KEY (cnpj_basico) AS (
    SELECT DISTINCT cnpj_basico, 0, cnpj_basico FROM silver_establishments
    WHERE cnpj_basico <> '' AND situacao_cadastral = 'INAPTA'
        AND snapshot_date = (SELECT max(snapshot_date) FROM establishments)
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_unfit)
    FROM reached JOIN company_links ON one = cnpj_basico
    WHERE other NOT IN (SELECT cnpj_basico FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
