-- uses: lifespans
SELECT *, (sum(n_opened - n_closed) OVER (PARTITION BY uf ORDER BY month))::BIGINT AS stock
FROM (
    SELECT uf, date_trunc('month', day)::DATE AS month,
        count(*) FILTER (opens) AS n_opened, count(*) FILTER (NOT opens) AS n_closed
    FROM (
        SELECT uf, data_inicio_atividade AS day, true AS opens FROM lifespans
        UNION ALL
        SELECT uf, closed_on, false FROM lifespans WHERE closed_on IS NOT NULL
    )
    GROUP BY ALL
)
