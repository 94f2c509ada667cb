-- uses: gold_establishments
WITH seen AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial,
        min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
        count(DISTINCT snapshot_date) AS n_snapshots,
        max(snapshot_date) = (SELECT max(snapshot_date) FROM establishments) AS listed
    FROM silver_establishments
    GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial,
    situacao_cadastral, idmunicipio, first_seen, last_seen, n_snapshots,
    EXISTS (
        FROM seen twin
        WHERE twin.listed AND twin.cnpj_basico = s.cnpj_basico AND twin.cnpj_ordem = s.cnpj_ordem
            AND twin.cnpj_dv = s.cnpj_dv
    ) AS flag_changed
FROM seen s
JOIN gold_establishments USING (cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial)
WHERE NOT listed
