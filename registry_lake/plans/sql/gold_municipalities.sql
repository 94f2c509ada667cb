-- uses: municipality_states
SELECT * EXCLUDE (id, snapshot_date, replaced_on) FROM municipality_states WHERE replaced_on IS NULL
