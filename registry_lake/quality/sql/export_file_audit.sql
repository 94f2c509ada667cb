-- uses: split_lines
SELECT file_path, count(*) AS n_lines, count(*) FILTER (blank) AS n_blank,
    count(*) FILTER (NOT blank AND fields IS NULL) AS n_irregular,
    count(*) FILTER (len(fields) < 30) AS n_short,
    count(*) FILTER (len(fields) = 30) AS n_good,
    count(*) FILTER (len(fields) > 30) AS n_long,
    arg_min(len(fields), line_no)::INTEGER AS width,
    bool_or(regexp_matches(line, '[^\x00-\x7f]'))
        AND bool_and(try(decode(line_bytes)) IS NOT NULL) AS looks_utf8
FROM split_lines GROUP BY file_path
