-- uses: located_gold, gold_municipalities
WITH coded AS (
    SELECT *, CASE WHEN length(cep) = 8 AND cep <> '00000000' THEN try_cast(cep AS BIGINT) END AS code
    FROM located_gold
), winners AS (
    SELECT code, cep, city, count(*) AS n_votes, txtmunicipio
    FROM coded JOIN gold_municipalities m ON city = m.idmunicipio
    WHERE code IS NOT NULL
    GROUP BY code, cep, city, txtmunicipio
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY n_votes DESC, city) = 1
), orphans AS (
    SELECT e.* FROM coded e ANTI JOIN gold_municipalities m ON city = m.idmunicipio
), matches AS (
    SELECT o.code, w.cep AS matched_cep, city AS suggested_id, n_votes,
        txtmunicipio AS suggested_name, abs(o.code - w.code) AS cep_distance
    FROM (SELECT DISTINCT code FROM orphans WHERE code IS NOT NULL) o, winners w
    QUALIFY row_number() OVER (PARTITION BY o.code ORDER BY cep_distance, w.code) = 1
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial, sys_datimportacao,
    idmunicipio, cep, matched_cep, suggested_id, n_votes, suggested_name, cep_distance
FROM orphans LEFT JOIN matches USING (code)
