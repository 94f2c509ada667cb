-- uses: establishment_states
SELECT * EXCLUDE (id, snapshot_date, replaced_on) FROM establishment_states
WHERE snapshot_date < (SELECT max(snapshot_date) FROM establishments)
    AND (replaced_on IS NULL OR replaced_on = (SELECT max(snapshot_date) FROM establishments))
