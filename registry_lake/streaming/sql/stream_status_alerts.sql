-- uses: silver_establishments
SELECT cnpj_completo, snapshot_date, lag(snapshot_date) OVER states AS previous_snapshot,
    if(active, 'reactivated', 'deactivated') AS alert
FROM (
    SELECT cnpj_completo, snapshot_date, bool_or(situacao_cadastral = 'ATIVA') AS active
    FROM silver_establishments
    WHERE cnpj_completo IS NOT NULL AND situacao_cadastral <> 'DESCONHECIDO' GROUP BY ALL
)
WINDOW states AS (PARTITION BY cnpj_completo ORDER BY snapshot_date)
QUALIFY active <> lag(active) OVER states
