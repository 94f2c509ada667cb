-- Every gold row that a run wrote, from its snapshot_date until it was replaced.
-- uses: establishment_survivors
WITH applied AS (
    SELECT * FROM establishment_survivors
    QUALIFY id IS NULL
        OR sys_vlrhash IS DISTINCT FROM lag(sys_vlrhash) OVER (PARTITION BY id ORDER BY snapshot_date)
), patched AS (
    SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER writes,
        lead(snapshot_date) OVER writes AS replaced_on,
        row_number() OVER writes AS write_no
    FROM applied
    WINDOW writes AS (
        PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial,
            if(id IS NULL, snapshot_date, NULL)
        ORDER BY snapshot_date)
)
SELECT * EXCLUDE (write_no) REPLACE (if(write_no > 1, sys_datimportacao, NULL) AS sys_datatualizacao)
FROM patched
