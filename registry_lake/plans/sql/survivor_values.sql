-- The cleaned values of survivors with complete keys as text, one per row.
-- uses: establishment_survivors
SELECT * FROM (
    SELECT id, snapshot_date, COLUMNS(* EXCLUDE (
        id, snapshot_date, cnpj_completo, sys_datimportacao, sys_datatualizacao, sys_vlrhash
    ))::VARCHAR
    FROM establishment_survivors WHERE id IS NOT NULL
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (
    id, snapshot_date, cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial
))))
