-- uses: raw_values
SELECT snapshot_date, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(*) FILTER (regexp_full_match(value, ' *')) AS n_blank,
    count(DISTINCT value) AS n_distinct, max(len(value))::INTEGER AS max_length
FROM raw_values GROUP BY ALL
