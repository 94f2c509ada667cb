-- uses: located_silver, silver_municipalities
WITH usual AS (
    SELECT snapshot_date, city, uf AS usual_uf FROM located_silver WHERE uf IS NOT NULL
    GROUP BY snapshot_date, city, uf
    QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_date, city ORDER BY count(*) DESC, uf)
), broken AS (
    SELECT snapshot_date, cnpj_completo, 'future_date' AS rule FROM located_silver
    WHERE data_inicio_atividade > snapshot_date OR data_situacao_cadastral > snapshot_date
    UNION ALL
    SELECT snapshot_date, cnpj_completo, 'status_before_opening' FROM located_silver
    WHERE data_situacao_cadastral < data_inicio_atividade
    UNION ALL
    SELECT snapshot_date, cnpj_completo, 'bad_postal_code' FROM located_silver
    WHERE len(cep) <> 8 OR cep = '00000000'
    UNION ALL
    SELECT snapshot_date, cnpj_completo, 'unknown_municipality' FROM located_silver e
    ANTI JOIN silver_municipalities m ON m.snapshot_date = e.snapshot_date AND m.idmunicipio = city
    UNION ALL
    SELECT snapshot_date, cnpj_completo, 'state_mismatch'
    FROM located_silver JOIN usual USING (snapshot_date, city) WHERE uf <> usual_uf
)
SELECT *, count(*) AS n_rows FROM broken GROUP BY ALL
