WITH arrivals AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM establishments
), distinct_rows AS (
    SELECT snapshot_date, source_file, count(*) AS n_distinct
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM arrivals) GROUP BY ALL
), timed AS (
    SELECT *, received_at > (
        SELECT min(received_at) FROM arrivals later WHERE later.snapshot_date > a.snapshot_date
    ) AS overtaken
    FROM arrivals a
)
SELECT snapshot_date, source_file, count(*) AS n_rows, count(*) - min(n_distinct) AS n_repeats,
    count(*) FILTER (received_at > snapshot_date + INTERVAL 8 HOUR) AS n_late,
    count(*) FILTER (overtaken) AS n_overtaken,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM timed JOIN distinct_rows USING (snapshot_date, source_file)
GROUP BY ALL
