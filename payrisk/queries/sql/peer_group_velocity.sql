WITH sender AS (
    SELECT account_key, peak, length((n_txns_out + n_txns_in)::VARCHAR)::INTEGER AS activity_band,
        if(contains(entity_name, ' #'), split_part(entity_name, ' #', 1), 'unknown') AS entity_kind
    FROM sender_peaks JOIN account_activity USING (account_key)
    LEFT JOIN stage_accounts USING (account_key)
), peers AS (
    SELECT entity_kind, activity_band, count(*) AS n_peers,
        list(peak ORDER BY peak)[ceil(count(*) * $velocity_percentile)::BIGINT] AS peer_threshold
    FROM sender
    GROUP BY ALL
)
SELECT account_key, entity_kind, activity_band, n_peers, peak AS peak_out_24h, peer_threshold,
    peak > peer_threshold AS above_peers,
    peak > (SELECT v.velocity_threshold FROM velocity_threshold v) AS above_global
FROM sender NATURAL JOIN peers
