-- The establishments that get a risk, and what became of them.
-- uses: establishment_survivors
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial,
    regexp_matches(cnpj_basico, '[012]$') AS held_out,
    EXISTS (
        SELECT 1 FROM establishment_survivors later
        WHERE later.id = earliest.id AND later.situacao_cadastral IN ('BAIXADA', 'INAPTA', 'SUSPENSA')
    ) AS lapsed
FROM establishment_survivors earliest
WHERE id IS NOT NULL AND situacao_cadastral = 'ATIVA'
    AND snapshot_date = (SELECT min(snapshot_date) FROM establishments)
