-- uses: city_activity_counts
SELECT city AS idmunicipio,
    (row_number() OVER (PARTITION BY city ORDER BY n DESC, code))::INTEGER AS activity_rank,
    code AS cnae_fiscal_principal, n AS n_establishments,
    n / sum(n) OVER (PARTITION BY city) AS city_share,
    city_share / (sum(n) OVER (PARTITION BY code) / sum(n) OVER ()) AS location_quotient
FROM city_activity_counts
QUALIFY activity_rank <= 5
