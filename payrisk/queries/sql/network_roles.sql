-- Every role that an account plays in a finding of the six network typologies.
SELECT account_key, detector AS evidence_type, 'member' AS role, detect_ts AS event_ts,
    NULL::VARCHAR AS counterparty, NULL::VARCHAR AS third_party,
    new_counterparties_window AS quantity, NULL::DOUBLE AS amount_usd
FROM fan_events
UNION ALL
SELECT account_key, 'gather_scatter', 'member', first_gather_ts, NULL, NULL,
    n_gather_events_followed_by_scatter, NULL
FROM gather_scatter
UNION ALL
SELECT members[place], 'cycle_' || len(members), 'member', cycle_start_ts,
    (members || members)[place + 1], if(len(members) = 3, (members || members)[place + 2], NULL),
    if(len(members) = 2, n_txns, NULL), usd_paid
FROM (SELECT *, generate_subscripts(members, 1) AS place FROM closed_walks)
UNION ALL
SELECT unnest([source_key, sink_key]), 'scatter_gather', unnest(['source', 'sink']), min(start_ts),
    unnest([sink_key, source_key]), NULL, count(*), NULL
FROM scatter_gather
GROUP BY source_key, sink_key
UNION ALL
SELECT intermediary_key, 'scatter_gather', 'intermediary', start_ts, source_key, sink_key, NULL, NULL
FROM scatter_gather
