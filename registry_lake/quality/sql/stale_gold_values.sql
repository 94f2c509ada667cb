-- uses: establishment_states, survivor_values
WITH gold_values AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM establishment_states WHERE replaced_on IS NULL)
    UNPIVOT (gold_value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), last_values AS (
    SELECT * FROM survivor_values QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial, column_name, gold_value,
    snapshot_date AS last_snapshot
FROM last_values JOIN gold_values USING (id, column_name)
WHERE value IS NULL
