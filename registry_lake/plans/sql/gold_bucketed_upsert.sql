-- The layout of the files changes no row.
-- uses: gold_establishments
SELECT * FROM gold_establishments
