-- uses: establishment_states
SELECT * EXCLUDE (id, snapshot_date, replaced_on) FROM establishment_states WHERE replaced_on IS NULL
