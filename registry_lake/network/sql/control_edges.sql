-- The number of active branches in one municipality that have their head office in another.
-- uses: head_offices
SELECT b.city AS source, h.city AS target, count(*) AS weight
FROM located_gold b JOIN head_offices h USING (cnpj_basico)
WHERE b.cnpj_completo IS NOT NULL AND b.identificador_matriz_filial = 'NAO'
    AND b.situacao_cadastral = 'ATIVA' AND b.city <> h.city
GROUP BY ALL
