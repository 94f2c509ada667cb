-- The table before the last run, plus the rows that this run inserts.
-- uses: gold_rollback, gold_establishments
SELECT * FROM gold_rollback
UNION ALL
SELECT * FROM gold_establishments
WHERE sys_datatualizacao IS NULL
    AND sys_datimportacao::DATE = (SELECT max(snapshot_date) FROM establishments)
