"""Fixed schemas for the raw inputs."""

# Maps column names to payments CSV headers, in file order. The "Account" header appears twice, so
# fields are always identified by position.
PAYMENT_FIELDS = {
    "ts": "Timestamp",
    "from_bank": "From Bank",
    "from_acct": "Account",
    "to_bank": "To Bank",
    "to_acct": "Account",
    "amt_recv": "Amount Received",
    "recv_cur": "Receiving Currency",
    "amt_paid": "Amount Paid",
    "pay_cur": "Payment Currency",
    "pay_fmt": "Payment Format",
    "is_laundering": "Is Laundering",
}

# Maps column names to accounts CSV headers, in file order.
ACCOUNT_FIELDS = {
    "bank_name": "Bank Name",
    "bank_id": "Bank ID",
    "account_number": "Account Number",
    "entity_id": "Entity ID",
    "entity_name": "Entity Name",
}

# Holds the raw text of a record with the wrong number of fields; null otherwise.
BAD_RECORD_COLUMN = "bad_record"

RAW_PAYMENTS_SCHEMA = ", ".join(
    ["line_no bigint", *(f"{name} string" for name in PAYMENT_FIELDS)]
)
RAW_ACCOUNTS_SCHEMA = ", ".join(
    ["line_no bigint", *(f"{name} string" for name in ACCOUNT_FIELDS)]
)
ATTEMPT_LINES_SCHEMA = "line_no bigint, line string"
CASE_REVIEWS_SCHEMA = (
    "review_id bigint, account_key string, reviewed_at timestamp_ntz, "
    "reviewer string, outcome string, note string"
)
