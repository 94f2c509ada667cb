-- uses: successive_survivors
SELECT *,
    n_establishments / sum(n_establishments) OVER (PARTITION BY snapshot_date, from_status) AS share
FROM (
    SELECT snapshot_date, coalesce(old_status, 'AUSENTE') AS from_status,
        coalesce(new_status, 'AUSENTE') AS to_status, count(*) AS n_establishments
    FROM successive_survivors
    WHERE snapshot_date > (SELECT min(snapshot_date) FROM establishments)
    GROUP BY ALL
)
