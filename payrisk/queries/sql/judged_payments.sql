-- Raw payment lines with a verdict on each field that can make a line invalid.
SELECT *,
    coalesce(strftime(try_strptime(ts, '%Y/%m/%d %H:%M'), '%Y/%m/%d %H:%M') = ts, false) AS ts_ok,
    coalesce(regexp_full_match(from_bank, '[0-9]{1,18}'), false) AS from_bank_ok,
    coalesce(from_acct <> '', false) AS from_acct_ok,
    coalesce(regexp_full_match(to_bank, '[0-9]{1,18}'), false) AS to_bank_ok,
    coalesce(to_acct <> '', false) AS to_acct_ok,
    coalesce(regexp_full_match(amt_recv, '-?[0-9]+([.][0-9]+)?'), false) AS amt_recv_ok,
    coalesce(regexp_full_match(amt_paid, '-?[0-9]+([.][0-9]+)?'), false) AS amt_paid_ok,
    coalesce(is_laundering IN ('', '0', '1'), true) AS is_laundering_ok,
    ts_ok AND from_bank_ok AND from_acct_ok AND to_bank_ok AND to_acct_ok
        AND amt_recv_ok AND amt_paid_ok AND is_laundering_ok AS is_valid
FROM raw_payments
