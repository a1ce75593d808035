SELECT from_account_key AS account_key, signal AS evidence_type,
    rank() OVER (
        PARTITION BY from_account_key, signal ORDER BY -amount_paid_usd NULLS LAST, txn_id
    )::INTEGER AS item_no,
    txn_id, txn_ts AS event_ts, amount_paid_usd AS amount_usd, to_account_key AS counterparty,
    payment_format
FROM rule_hits JOIN payment_edges USING (txn_id)
WHERE from_account_key IN (SELECT a.account_key FROM alerts a)
QUALIFY item_no <= $evidence_items
