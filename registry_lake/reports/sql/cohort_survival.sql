-- uses: lifespans
WITH ages AS (
    SELECT year(data_inicio_atividade)::INTEGER AS opening_year, identificador_matriz_filial,
        ((coalesce(closed_on, today) - data_inicio_atividade) // 365)::INTEGER AS age_years,
        count(*) AS n, count(closed_on) AS n_closed
    FROM lifespans WHERE situacao_cadastral <> 'BAIXADA' OR closed_on IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT opening_year, identificador_matriz_filial, a.age_years,
        sum(older.n)::BIGINT AS n_at_risk, a.n_closed
    FROM ages a JOIN ages older USING (opening_year, identificador_matriz_filial)
    WHERE older.age_years >= a.age_years
    GROUP BY ALL
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (
    PARTITION BY opening_year, identificador_matriz_filial ORDER BY age_years) AS survival
FROM risks
