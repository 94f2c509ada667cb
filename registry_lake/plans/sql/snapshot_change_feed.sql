-- uses: successive_survivors
SELECT snapshot_date, cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial,
    CASE WHEN old_hash IS NULL THEN 'insert' WHEN new_hash IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    old_hash, new_hash
FROM successive_survivors
WHERE old_hash IS DISTINCT FROM new_hash
