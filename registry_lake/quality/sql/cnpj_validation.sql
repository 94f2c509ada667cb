-- The weights run 2 to 9 from the right and then start again.
-- uses: silver_establishments
WITH ids AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS n_rows,
        CASE WHEN len(cnpj_basico) = 8 AND len(cnpj_ordem) = 4
            THEN string_split(reverse(cnpj_basico || cnpj_ordem), '')::INTEGER[] END AS digits
    FROM silver_establishments GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv
), with_first AS (
    SELECT *, list_sum([digit * (2 + (i - 1) % 8) FOR digit, i IN digits]) % 11 AS r1,
        if(r1 < 2, 0, 11 - r1) AS dv1
    FROM ids
), with_both AS (
    SELECT *, (2 * dv1 + list_sum([digit * (2 + i % 8) FOR digit, i IN digits])) % 11 AS r2,
        dv1::VARCHAR || if(r2 < 2, 0, 11 - r2)::VARCHAR AS expected_dv
    FROM with_first
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, n_rows, expected_dv,
    CASE WHEN '' IN (coalesce(cnpj_basico, ''), coalesce(cnpj_ordem, ''), coalesce(cnpj_dv, ''))
            THEN 'missing_part'
        WHEN expected_dv IS NULL OR len(cnpj_dv) <> 2 THEN 'bad_length'
        WHEN expected_dv <> cnpj_dv THEN 'bad_check_digits'
        ELSE 'valid' END AS verdict
FROM with_both
