-- Every timely loop of two or three pairs, walked from its smallest key.
WITH RECURSIVE walk AS (
    SELECT [from_account_key] AS members, to_account_key AS reached, [first_ts] AS starts,
        last_ts AS first_end, n_txns, usd_paid
    FROM account_pairs
    WHERE from_account_key < to_account_key
    UNION ALL
    SELECT members || [reached], to_account_key, starts || [first_ts], least(first_end, last_ts),
        walk.n_txns + leg.n_txns, walk.usd_paid + leg.usd_paid
    FROM walk JOIN account_pairs leg ON from_account_key = reached
    WHERE reached > members[1] AND to_account_key >= members[1] AND len(members) < 3
)
SELECT members, list_min(starts) AS cycle_start_ts, n_txns, usd_paid
FROM walk
WHERE reached = members[1]
    AND date_diff('minute', first_end, list_max(starts)) <= 60 * $graph_window_hours
