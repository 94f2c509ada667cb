SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS window_start, snapshot_date,
    count(*) AS n_rows,
    count(*) - count(cnpj_basico || cnpj_ordem || cnpj_dv) AS n_null_key,
    count(*) - count(*) FILTER (situacao_cadastral IN ('01', '02', '03', '04', '05', '08'))
        AS n_unknown_status
FROM establishments GROUP BY ALL
