WITH drift AS (
    SELECT payment_currency AS currency,
        abs(amount_received_usd - amount_paid_usd) / amount_paid_usd AS raw_gap,
        if(raw_gap < 1e-9, 0, raw_gap) AS gap
    FROM payments_usd
    WHERE is_cross_currency AND amount_paid_usd > 0
)
SELECT currency, (usd_per_unit_p95 - usd_per_unit_p05) / nullif(usd_per_unit, 0) AS rate_spread,
    count(gap) AS n_payments, quantile_cont(gap, 0.99) AS gap_p99, max(gap) AS gap_max
FROM fx_rates LEFT JOIN drift USING (currency)
GROUP BY ALL
