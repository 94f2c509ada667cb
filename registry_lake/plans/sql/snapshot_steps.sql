-- Each snapshot date with the one directly before it.
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
FROM (SELECT DISTINCT snapshot_date FROM establishments)
