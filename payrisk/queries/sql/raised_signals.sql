SELECT account_key, signal, weight
FROM (
    SELECT from_account_key AS account_key, signal FROM rule_hits JOIN payment_edges USING (txn_id)
    UNION SELECT account_key, evidence_type FROM network_roles
)
JOIN signal_weights USING (signal)
