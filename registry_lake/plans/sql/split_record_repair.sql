-- uses: split_lines
WITH counted AS (
    SELECT *, sum(len(regexp_extract_all(line, '"'))) OVER (
        PARTITION BY file_path ORDER BY line_no) % 2 = 0 AS ends_record
    FROM split_lines
), numbered AS (
    SELECT *, count(*) FILTER (ends_record) OVER (
        PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS record_no
    FROM counted
)
SELECT file_path, min(line_no) AS first_line_no, count(*) AS n_lines,
    string_agg(line, chr(10) ORDER BY line_no) AS record, bool_or(ends_record) AS complete
FROM numbered GROUP BY file_path, record_no
HAVING NOT bool_and(blank)
