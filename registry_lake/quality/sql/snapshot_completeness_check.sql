-- uses: silver_establishments, snapshot_steps
SELECT steps.snapshot_date, earlier.uf, count(DISTINCT earlier.cnpj_completo) AS n_expected,
    n_expected - count(DISTINCT later.cnpj_completo) AS n_missing,
    n_missing / n_expected AS missing_share, 50 * n_missing <= n_expected AS passed
FROM snapshot_steps steps
JOIN silver_establishments earlier ON earlier.snapshot_date = steps.previous
LEFT JOIN silver_establishments later
    ON later.snapshot_date = steps.snapshot_date AND later.cnpj_completo = earlier.cnpj_completo
WHERE earlier.cnpj_completo IS NOT NULL
GROUP BY steps.snapshot_date, earlier.uf
