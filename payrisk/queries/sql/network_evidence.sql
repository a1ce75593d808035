FROM network_roles SEMI JOIN alerts USING (account_key)
QUALIFY row_number() OVER (
    PARTITION BY account_key, evidence_type ORDER BY event_ts, counterparty, role, third_party
) <= $evidence_items
