-- Passes the smallest id along the links until no company learns of a smaller one.
-- uses: company_links
WITH RECURSIVE labels (cnpj_basico, group_id) USING KEY (cnpj_basico) AS (
    SELECT DISTINCT cnpj_basico, cnpj_basico FROM silver_establishments WHERE cnpj_basico <> ''
    UNION ALL
    SELECT other, min(labels.group_id)
    FROM labels
    JOIN company_links ON one = labels.cnpj_basico
    JOIN recurring.labels known ON known.cnpj_basico = other
    WHERE labels.group_id < known.group_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
