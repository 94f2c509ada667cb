-- uses: office_counts_by_city
WITH named AS (
    SELECT idmunicipio, txtmunicipio, head_offices + branches AS n_active,
        regexp_replace(strip_accents(txtmunicipio), '[^\p{L}\p{N}]', '', 'g') AS plain_name
    FROM office_counts_by_city
)
SELECT one.idmunicipio, one.txtmunicipio, one.n_active,
    count(*) FILTER (other.txtmunicipio = one.txtmunicipio) AS n_namesakes,
    coalesce(sum(other.n_active) FILTER (other.txtmunicipio = one.txtmunicipio), 0)::BIGINT
        AS n_active_added,
    count(*) FILTER (other.txtmunicipio <> one.txtmunicipio) AS n_variants,
    coalesce(sum(other.n_active) FILTER (other.txtmunicipio <> one.txtmunicipio), 0)::BIGINT
        AS n_active_missed
FROM named one JOIN named other
    ON one.plain_name = other.plain_name AND one.idmunicipio <> other.idmunicipio
GROUP BY ALL
