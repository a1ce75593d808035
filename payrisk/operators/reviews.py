"""Validate analyst reviews and derive each account's current disposition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.functions.expressions import string_literals
from payrisk.functions.frames import aggregate

OUTCOMES = ("escalate", "clear", "more_info")
_OUTCOME = "lower(trim(outcome))"
_REJECTION_REASON = f"""case
    when account_key is null then 'account_key missing'
    when reviewed_at is null then 'reviewed_at missing'
    when ({_OUTCOME} in ({string_literals(OUTCOMES)})) is not true then 'outcome unknown'
end"""


def get_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return one status row per valid review, with the outcome normalized."""
    return reviews.where(f"{_REJECTION_REASON} is null").selectExpr(
        "account_key",
        f"{_OUTCOME} as outcome",
        "review_id",
        "reviewed_at",
        "reviewer",
        "bigint(1) as n_reviews",
    )


def quarantined_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that fail validation, each with a rejection ``reason``."""
    return reviews.selectExpr("*", f"{_REJECTION_REASON} as reason").where(
        "reason is not null"
    )


def get_latest_status(statuses: DataFrame) -> DataFrame:
    """Return each account's latest status and review count; ties go to the larger ``review_id``."""
    by_account = aggregate(
        statuses,
        ["account_key"],
        "max_by(struct(outcome, review_id, reviewed_at, reviewer), struct(reviewed_at, review_id))"
        " as latest",
        "sum(n_reviews) as n_reviews",
    )
    return by_account.select("account_key", "latest.*", "n_reviews")


def case_status(reviews: DataFrame) -> DataFrame:
    """Deduplicate valid reviews and return each reviewed account's current disposition."""
    return get_latest_status(get_valid_reviews(reviews).distinct())
