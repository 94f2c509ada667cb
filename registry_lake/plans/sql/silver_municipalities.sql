-- The cleaned municipality rows of all snapshots.
SELECT code AS idmunicipio, name AS txtmunicipio,
    snapshot_date + INTERVAL 8 HOUR AS sys_datimportacao,
    NULL::TIMESTAMP AS sys_datatualizacao,
    sha256(concat_ws('||', code, name)) AS sys_vlrhash,
    snapshot_date
FROM (
    SELECT snapshot_date, trim(upper(replace(txtmunicipio, 'ß', 'SS')), ' ') AS name,
        CASE WHEN regexp_full_match(idmunicipio, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN try_cast(regexp_extract(idmunicipio, '[+-]?[0-9]+') AS BIGINT) END AS code
    FROM municipalities
)
