SELECT staged.* REPLACE (record.place AS txn_id)
FROM stage_payments staged
JOIN (SELECT line_no, rank() OVER (ORDER BY line_no) AS place FROM raw_payments) record
    ON record.line_no = staged.txn_id
