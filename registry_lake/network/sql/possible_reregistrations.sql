-- DuckDB measures edit distance in bytes, so each pair's characters are first mapped to ASCII.
-- uses: addressed_gold
WITH pairs AS (
    SELECT o.cnpj_completo AS old_cnpj, n.cnpj_completo AS new_cnpj,
        o.nome_fantasia AS old_name, n.nome_fantasia AS new_name,
        array_to_string(list_sort(list_distinct(string_split(old_name || new_name, ''))), '') AS used,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS plain
    FROM addressed_gold o JOIN addressed_gold n USING (cep, numero)
    WHERE o.situacao_cadastral IN ('BAIXADA', 'INAPTA') AND n.situacao_cadastral = 'ATIVA'
        AND o.cnpj_basico <> n.cnpj_basico
)
SELECT old_cnpj, new_cnpj,
    min(levenshtein(translate(old_name, used, plain), translate(new_name, used, plain)))::INTEGER
        AS name_distance
FROM pairs
WHERE old_cnpj IS NOT NULL AND new_cnpj IS NOT NULL AND least(len(old_name), len(new_name)) >= 6
GROUP BY ALL HAVING name_distance <= 2
