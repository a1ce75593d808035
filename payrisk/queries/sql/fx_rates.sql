SELECT currency, q[1] AS usd_per_unit, q[2] AS usd_per_unit_p05, q[3] AS usd_per_unit_p95, n_pair_rows
FROM (
    SELECT currency, quantile_cont(rate, [0.5, 0.05, 0.95]) AS q, count(*) AS n_pair_rows
    FROM implied_rates
    GROUP BY ALL
    UNION ALL VALUES ('$base_currency', [1, 1, 1], NULL)
)
