WITH covered AS (
    SELECT detector, account_key, counterparty, min(detect_ts) AS first_detect_ts
    FROM first_contacts JOIN fan_events USING (detector, account_key)
    WHERE date_diff('minute', first_ts, detect_ts) BETWEEN 0 AND 60 * $graph_window_hours
    GROUP BY ALL
)
SELECT covered.*, first_ts, n_txns, usd_paid, entity_id,
    greatest(count(entity_id) OVER (PARTITION BY detector, covered.account_key, entity_id) - 1, 0)
        AS n_same_owner
FROM covered
JOIN account_pairs
    ON from_account_key = if(detector = 'fan_out', covered.account_key, counterparty)
    AND to_account_key = if(detector = 'fan_out', counterparty, covered.account_key)
LEFT JOIN stage_accounts listed ON listed.account_key = counterparty
