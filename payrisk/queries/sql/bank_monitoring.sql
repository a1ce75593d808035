WITH banked AS (
    SELECT *, split_part(account_key, '_', 1)::BIGINT AS bank_id FROM account_risk
), views AS (
    SELECT *, unnest(list_distinct(
        [split_part(from_account_key, '_', 1)::BIGINT, split_part(to_account_key, '_', 1)::BIGINT]
    )) AS bank_id
    FROM payment_edges
), seen AS (
    SELECT DISTINCT bank_id, from_account_key AS sender, to_account_key AS receiver FROM views
), peaks AS (
    SELECT bank_id, from_account_key AS account_key, max(n) AS peak
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY bank_id, from_account_key ORDER BY txn_ts
            RANGE INTERVAL $velocity_window_hours HOURS PRECEDING
        ) AS n
        FROM views
    )
    GROUP BY ALL
), limits AS (
    SELECT bank_id, quantile_disc(peak, $velocity_percentile) AS bank_limit FROM peaks GROUP BY ALL
), seen_shapes AS (
    SELECT a.bank_id, [account_a, account_b, account_c] AS members, 'cycle_3' AS signal
    FROM cycle_3
    JOIN seen a ON (a.sender, a.receiver) = (account_a, account_b)
    JOIN seen b ON (b.bank_id, b.sender, b.receiver) = (a.bank_id, account_b, account_c)
    JOIN seen c ON (c.bank_id, c.sender, c.receiver) = (a.bank_id, account_c, account_a)
    UNION ALL
    SELECT a.bank_id, [source_key, intermediary_key, sink_key], 'scatter_gather'
    FROM scatter_gather
    JOIN seen a ON (a.sender, a.receiver) = (source_key, intermediary_key)
    JOIN seen b ON (b.bank_id, b.sender, b.receiver) = (a.bank_id, intermediary_key, sink_key)
    QUALIFY count(*) OVER (PARTITION BY a.bank_id, source_key, sink_key) >= $scatter_gather_k
), own_signals AS (
    SELECT bank_id, account_key, signal FROM raised_signals JOIN banked USING (account_key)
    WHERE signal NOT IN ('high_velocity', 'cycle_3', 'scatter_gather')
    UNION SELECT bank_id, unnest(members), signal FROM seen_shapes
    UNION SELECT bank_id, account_key, 'high_velocity' FROM peaks JOIN limits USING (bank_id)
    WHERE peak > bank_limit
), own_points AS (
    SELECT account_key, coalesce(sum(weight), 0)::INTEGER AS points, count(signal)::INTEGER AS n
    FROM banked
    LEFT JOIN own_signals USING (bank_id, account_key)
    LEFT JOIN signal_weights USING (signal)
    GROUP BY ALL
)
SELECT account_key, bank_id,
    rank() OVER (
        PARTITION BY bank_id ORDER BY (-points, -n, -round(usd_out + usd_in, 2), account_key)
    ) AS bank_rank,
    points AS risk_score, n AS n_flag_types, bank_limit AS velocity_threshold,
    banked.risk_score AS network_score,
    ['neither', 'bank_only', 'network_only', 'both'][
        1 + (points >= $alert_cutoff)::INTEGER + 2 * (network_score >= $alert_cutoff)::INTEGER
    ] AS alerted_by
FROM banked JOIN own_points USING (account_key) JOIN limits USING (bank_id)
