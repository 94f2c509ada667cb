-- uses: stream_gold_upsert, snapshot_steps
SELECT latest.* EXCLUDE (snapshot_date), steps.snapshot_date AS deleted_on
FROM stream_gold_upsert latest LEFT JOIN snapshot_steps steps ON latest.snapshot_date = steps.previous
