"""Extract payment subgraphs around the highest-risk accounts for visualisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.frames import aggregate
from payrisk.operators.pairs import PAIR_KEY
from payrisk.operators.scoring import get_top_risk_accounts
from payrisk.operators.timeline import both_legs
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize


def top_alert_subgraphs(
    scores: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each top-ranked account's ego network: all pairs among it and its counterparties.

    Each account collects the set of centres it neighbours, bounded by the ranked list size. A pair
    is assigned to the intersection of its endpoints' sets, which avoids a self-join of neighbours.
    """
    top_accounts = get_top_risk_accounts(scores, settings.ranked_list_size)
    centres = F.broadcast(
        materialize(
            top_accounts.selectExpr("risk_rank as centre_rank", "account_key"),
            "centres",
        )
    )
    neighbours = (
        both_legs(pairs)
        .join(centres, "account_key")
        .selectExpr(
            "centre_rank", f"explode(array({', '.join(PAIR_KEY)})) as account_key"
        )
    )
    members = materialize(
        aggregate(
            neighbours, ["account_key"], "collect_set(centre_rank) as centres"
        ).join(scores.select("account_key", "risk_score"), "account_key"),
        "neighbours",
    )
    for side in ("from", "to"):
        prefixed_members = members.toDF(
            f"{side}_account_key", f"{side}_centres", f"{side}_score"
        )
        pairs = pairs.join(prefixed_members, f"{side}_account_key")
    return (
        pairs.selectExpr(
            "*", "explode(array_intersect(from_centres, to_centres)) as centre_rank"
        )
        .join(centres, "centre_rank")
        .selectExpr(
            "centre_rank",
            "account_key as centre_key",
            *PAIR_KEY,
            "n_txns",
            "usd_paid",
            "from_score",
            "to_score",
        )
    )
