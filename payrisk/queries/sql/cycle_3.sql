SELECT members[1] AS account_a, members[2] AS account_b, members[3] AS account_c,
    cycle_start_ts, usd_paid
FROM closed_walks
WHERE len(members) = 3
