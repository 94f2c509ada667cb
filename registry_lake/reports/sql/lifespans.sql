-- The gold establishments opened by the latest snapshot, with their closing date if plausible.
-- uses: gold_establishments
SELECT *, CASE WHEN situacao_cadastral = 'BAIXADA'
    AND data_situacao_cadastral BETWEEN data_inicio_atividade AND today
    THEN data_situacao_cadastral END AS closed_on
FROM (SELECT *, (SELECT max(snapshot_date) FROM establishments) AS today FROM gold_establishments)
WHERE data_inicio_atividade <= today
