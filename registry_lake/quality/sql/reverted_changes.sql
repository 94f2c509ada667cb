-- uses: field_changes
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial, column_name,
    made.snapshot_date AS changed_on, undone.snapshot_date AS reverted_on,
    made.old_value AS restored_value, made.new_value AS interim_value
FROM field_changes made
JOIN field_changes undone
    USING (cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial, column_name)
WHERE undone.snapshot_date > made.snapshot_date
QUALIFY undone.new_value IS NOT DISTINCT FROM made.old_value
    AND undone.snapshot_date = min(undone.snapshot_date) OVER (PARTITION BY
        cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial, column_name, made.snapshot_date)
