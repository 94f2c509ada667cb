-- Every line decoded as ISO-8859-1, with its fields as written if it is regular.
WITH decoded AS (
    SELECT *, array_to_string(
        [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], ''
    ) AS line
    FROM shard_lines
)
SELECT *, NOT regexp_matches(line, '[^\x00-\x20]') AS blank,
    CASE WHEN NOT blank AND regexp_full_match(';' || line, '(?s)(;("([^"\\]|\\.)*"|[^";]*))+')
        THEN regexp_extract_all(';' || line, '(?s);("([^"\\]|\\.)*"|[^";]*)', 1) END AS fields
FROM decoded
