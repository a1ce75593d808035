WITH RECURSIVE path AS (
    SELECT [from_account_key] AS members, to_account_key AS reached, [first_ts] AS starts,
        [last_ts] AS ends, usd_paid
    FROM account_pairs
    UNION ALL
    SELECT members || [reached], to_account_key, starts || [first_ts], ends || [last_ts],
        path.usd_paid + leg.usd_paid
    FROM path JOIN account_pairs leg ON from_account_key = reached
    WHERE reached > members[1] AND reached NOT IN members AND len(members) < 6
)
SELECT array_to_string(members, '>') AS cycle_path, len(members)::INTEGER AS n_accounts,
    list_min(starts) AS cycle_start_ts, usd_paid
FROM path
WHERE reached = members[1] AND len(members) >= 4
    AND date_diff('minute', list_min(ends), list_max(starts)) <= 60 * $graph_window_hours
