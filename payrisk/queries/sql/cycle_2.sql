SELECT members[1] AS account_a, members[2] AS account_b, cycle_start_ts, n_txns, usd_paid
FROM closed_walks
WHERE len(members) = 2
