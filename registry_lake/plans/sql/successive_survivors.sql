-- Each complete key's hash and status in a snapshot and in the one directly before.
-- uses: establishment_survivors, snapshot_steps
WITH complete AS (
    SELECT * FROM establishment_survivors WHERE id IS NOT NULL
), carried AS (
    SELECT c.* REPLACE (s.snapshot_date AS snapshot_date)
    FROM complete c JOIN snapshot_steps s ON c.snapshot_date = s.previous
)
SELECT snapshot_date, cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial,
    carried.sys_vlrhash AS old_hash, complete.sys_vlrhash AS new_hash,
    carried.situacao_cadastral AS old_status, complete.situacao_cadastral AS new_status
FROM carried FULL JOIN complete
    USING (snapshot_date, cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial)
