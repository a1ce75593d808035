"""Propagate risk from alerted accounts along money flows, as in personalised PageRank."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.expressions import double, inline_rows
from payrisk.functions.frames import aggregate, hot_join, union
from payrisk.functions.numbering import number_rows
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.operators.scoring import is_alert
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

# Contributions are summed per account after this many hops.
HOPS_PER_MERGE = 12
# Accounts with more links than this are salted into buckets of roughly this size.
LINKS_PER_PART = 250_000
# Links per task in a hop: the minimum that justifies the task overhead, and the maximum.
_LINKS_PER_TASK_RANGE = (100_000, 2_000_000)
# Residuals below this fraction of the mean accumulate before being propagated.
_DEFERRED_SHARE = 0.05
# Amounts are capped at this value to keep their sums finite.
_LARGE_VALUE = 1e290

Hop = Callable[[DataFrame], DataFrame]


def risk_propagation(
    risk: DataFrame,
    pairs: DataFrame,
    settings: Settings = DEFAULTS,
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute the ``downstream`` and ``upstream`` propagated risk of every ranked account.

    Alerted accounts are seeded with ``1 - damping``. Each account propagates a ``damping`` fraction
    of its value to its receivers (or upstream to its senders), weighted by the USD amounts in the
    materialized ``pairs``. Values are accurate to within ``tolerance``. ``lead_rank`` ranks
    non-alerted accounts by the sum of both directions, breaking ties by risk rank.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    flows = materialize(_build_flow_graph(risk, pairs), "flows")
    senders, metrics = materialize_with_metrics(
        aggregate(flows, ["src"], "sum(usd) as all_usd", "count(*) as n_links"),
        "senders",
        n_links="coalesce(sum(n_links), 0)",
    )
    links = hot_join(flows, senders, ["src"]).selectExpr(
        "src", "dst", f"{double(damping)} * (usd / all_usd) as share"
    )
    links = materialize(links, "links")
    seeds = risk.where(is_alert(settings)).selectExpr(
        "explode(array(risk_rank, -risk_rank)) as id", f"{double(1 - damping)} as total"
    )
    n_tasks = _choose_task_count(
        metrics["n_links"], risk.sparkSession.sparkContext.defaultParallelism
    )
    with _cached_hop_function(links, senders, n_tasks) as run_hop:
        sender_totals = _propagate_residuals(
            seeds, run_hop, damping, tolerance * (1 - damping) / damping**2
        )
    contributions = hot_join(links, sender_totals, ["src"]).selectExpr(
        "dst as id", "share * total as total"
    )
    propagated_risk = aggregate(
        union([seeds, contributions]),
        ["abs(id) as risk_rank"],
        "round(sum(if(id > 0, total, 0)), 12) as downstream",
        "round(sum(if(id < 0, total, 0)), 12) as upstream",
    )
    accounts = risk.select("account_key", "risk_score", "risk_rank")
    scored = accounts.join(propagated_risk, "risk_rank", "left").fillna(
        0.0, ["downstream", "upstream"]
    )
    scored = materialize(scored, "suspicion")
    non_alerts = scored.where(f"not {is_alert(settings)}")
    leads = number_rows(
        non_alerts, ["-(downstream + upstream)", "risk_rank"], "lead_rank"
    )
    return union([scored.where(is_alert(settings)), leads]).drop("risk_rank")


def _build_flow_graph(risk: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build one graph with vertex ids ``risk_rank`` downstream and ``-risk_rank`` upstream."""
    ranked = pairs.where("usd_paid > 0")
    for side in ("from", "to"):
        ranks = risk.selectExpr(
            f"account_key as {side}_account_key", f"risk_rank as {side}_rank"
        )
        ranked = hot_join(ranked, ranks, [f"{side}_account_key"])
    directions = [
        {"src": "from_rank", "dst": "to_rank"},
        {"src": "-to_rank", "dst": "-from_rank"},
    ]
    return ranked.selectExpr(
        inline_rows(directions), f"least(usd_paid, {double(_LARGE_VALUE)}) as usd"
    )


def _choose_task_count(n_links: int, n_cores: int) -> int:
    min_links, max_links = _LINKS_PER_TASK_RANGE
    return max(min(n_links // min_links, n_cores), n_links // max_links + 1)


@contextmanager
def _cached_hop_function(
    links: DataFrame, senders: DataFrame, n_tasks: int
) -> Iterator[Hop]:
    """Yield a function that propagates residuals (``fresh``) one hop and sums them per receiver.

    Links are partitioned once and cached, so each hop shuffles only residuals. The many accounts
    with no outgoing links can be skipped, and each hub's links are salted across partitions.
    """
    hubs = senders.where(f"n_links > {LINKS_PER_PART}").selectExpr(
        "src", f"ceil(n_links / {LINKS_PER_PART}) as n_parts"
    )
    hubs, metrics = materialize_with_metrics(hubs, "hubs", n="count(*)")

    def repartition_with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        if metrics["n"]:
            with_salt_counts = df.join(F.broadcast(hubs), "src", "left").fillna(
                {"n_parts": 1}
            )
        else:
            with_salt_counts = df.selectExpr("*", "1L as n_parts")
        salted = with_salt_counts.selectExpr(*df.columns, f"{salt_expr} as part")
        return salted.repartition(n_tasks, "src", "part")

    def run_hop(residuals: DataFrame) -> DataFrame:
        replicated = repartition_with_salt(
            residuals, "explode(sequence(0L, n_parts - 1))"
        )
        messages = cached_links.join(replicated.hint("shuffle_hash"), ["src", "part"])
        return aggregate(messages, ["dst as src"], "sum(share * fresh) as fresh")

    links_to_senders = KeyBloomFilter(senders.selectExpr("src as dst"), ["dst"]).passed(
        links
    )
    cached_links = repartition_with_salt(
        links_to_senders, "pmod(xxhash64(dst), n_parts)"
    ).persist()
    try:
        # Populate the cache first; until then Spark does not know the cached table's partitioning.
        cached_links.count()
        yield run_hop
    finally:
        cached_links.unpersist()


def _propagate_residuals(
    seeds: DataFrame, run_hop: Hop, damping: float, residual_tolerance: float
) -> DataFrame:
    """Return each linked account's ``total`` once residuals sum to at most ``residual_tolerance``.

    Most of the residual mass (``fresh``) soon concentrates in a few closed cycles. Small residuals
    elsewhere are deferred until they exceed the push threshold. They remain in ``fresh``, so no
    mass is lost and the error bound holds.
    """
    checkpoint = IterationCheckpoint(
        "suspicion", fresh="coalesce(sum(fresh), 0)", mean="avg(nullif(fresh, 0))"
    )
    hop_checkpoints = [
        IterationCheckpoint("arrived", most="coalesce(max(fresh), 0)")
        for _ in range(HOPS_PER_MERGE)
    ]
    state = checkpoint.advance(seeds.selectExpr("id as src", "total", "total as fresh"))
    while checkpoint.measured["fresh"] > residual_tolerance:
        frontier = state
        threshold = _DEFERRED_SHARE * checkpoint.measured["mean"]
        partials = []
        for hop_checkpoint in hop_checkpoints:
            should_push = f"fresh > {double(threshold)}"
            partials.append(
                frontier.selectExpr(
                    "src", "total", f"if({should_push}, 0, fresh) as fresh"
                )
            )
            frontier = hop_checkpoint.advance(
                run_hop(frontier.where(should_push).drop("total"))
            )
            frontier = frontier.selectExpr("*", "fresh as total")
            threshold = threshold * damping
            if hop_checkpoint.measured["most"] <= threshold:
                break
        sum_exprs = ("sum(total) as total", "sum(fresh) as fresh")
        state = checkpoint.advance(
            aggregate(union([*partials, frontier]), ["src"], *sum_exprs)
        )
    return state
