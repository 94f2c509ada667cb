-- uses: survivor_values
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial, snapshot_date, column_name,
    lag(snapshot_date) OVER appearances AS previous_snapshot,
    lag(value) OVER appearances AS old_value,
    value AS new_value
FROM survivor_values
WINDOW appearances AS (PARTITION BY id, column_name ORDER BY snapshot_date)
QUALIFY previous_snapshot IS NOT NULL AND old_value IS DISTINCT FROM new_value
