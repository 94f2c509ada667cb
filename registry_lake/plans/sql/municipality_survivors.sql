-- Each snapshot's row with the greatest hash per code.
-- uses: silver_municipalities
SELECT *, idmunicipio::VARCHAR AS id
FROM silver_municipalities
QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_date, idmunicipio ORDER BY sys_vlrhash DESC)
