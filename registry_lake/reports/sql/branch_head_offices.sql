-- uses: head_offices
SELECT cnpj_basico, b.cnpj_ordem, b.cnpj_dv,
    h.cnpj_completo AS head_office_cnpj, h.situacao_cadastral AS head_office_status,
    CASE WHEN h.cnpj_completo IS NULL THEN 'no_head_office'
        WHEN b.city = h.city THEN 'same_city'
        WHEN b.uf = h.uf THEN 'same_state'
        WHEN b.uf IS NOT NULL AND h.uf IS NOT NULL THEN 'other_state'
        ELSE 'unknown' END AS relation
FROM located_gold b LEFT JOIN head_offices h USING (cnpj_basico)
WHERE b.cnpj_completo IS NOT NULL AND cnpj_basico <> ''
    AND b.identificador_matriz_filial = 'NAO' AND b.situacao_cadastral = 'ATIVA'
