-- The full upsert, less the rows that its last run inserts.
-- uses: gold_establishments
SELECT * FROM gold_establishments
WHERE sys_datatualizacao IS NOT NULL
    OR sys_datimportacao::DATE < (SELECT max(snapshot_date) FROM establishments)
