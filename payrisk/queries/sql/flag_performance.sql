WITH trial AS (
    SELECT 'account' AS level, signal, is_laundering_account AS positive,
        (account_key, signal) IN (SELECT (r.account_key, r.signal) FROM raised_signals r) AS hit
    FROM signal_weights LEFT JOIN account_activity ON true
    UNION ALL
    SELECT 'transaction', signal, if(txn_id IS NULL, NULL, is_laundering IS NOT DISTINCT FROM 1),
        (txn_id, signal) IN (SELECT (h.txn_id, h.signal) FROM rule_hits h)
    FROM payment_rules LEFT JOIN payment_edges ON true
)
SELECT level, signal AS flag_name, count(*) FILTER (hit) AS flagged,
    count(*) FILTER (hit AND positive) AS tp, flagged / nullif(count(positive), 0) AS flag_rate,
    tp / nullif(flagged, 0) AS "precision", tp / nullif(count(*) FILTER (positive), 0) AS recall,
    recall / nullif(flag_rate, 0) AS lift_over_base_rate
FROM trial
GROUP BY level, signal
