-- uses: establishment_survivors
SELECT * EXCLUDE (id, snapshot_date) FROM establishment_survivors
WHERE snapshot_date = (SELECT min(snapshot_date) FROM establishments)
