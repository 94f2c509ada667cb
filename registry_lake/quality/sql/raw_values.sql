-- The values of the raw establishment rows, one per row.
SELECT * FROM (SELECT * EXCLUDE (source_file, received_at) FROM establishments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date))))
