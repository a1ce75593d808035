"""One-pass estimates for sizing a build. Only fixed-size sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from payrisk.functions.expressions import double, inline_rows, text
from payrisk.functions.frames import aggregate

_SKETCH_MERGE_BUCKETS = 256


def approx_network_growth(edges: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate daily and cumulative active accounts and pairs with HyperLogLog sketches.

    Fifteen bits give a standard error of 0.6%. The running union is over one row per day.
    """
    sketch_keys = {
        "senders": "from_account_key",
        "receivers": "to_account_key",
        "pairs": "xxhash64(from_account_key, to_account_key)",
    }
    partial_sketches = aggregate(
        _with_merge_bucket(edges),
        ["merger", "date(txn_ts) as txn_date"],
        "count(*) as n_payments",
        *(
            f"hll_sketch_agg({key}, {precision_bits}) as {name}"
            for name, key in sketch_keys.items()
        ),
    )
    daily_sketches = aggregate(
        partial_sketches,
        ["txn_date"],
        "sum(n_payments) as n_payments",
        *(f"hll_union_agg({name}) as {name}" for name in sketch_keys),
    ).selectExpr("*", "hll_union(senders, receivers) as accounts")
    metrics = ("accounts", "pairs")
    return daily_sketches.selectExpr(
        "txn_date",
        "n_payments",
        *(f"hll_sketch_estimate({name}) as est_{name}" for name in metrics),
        *(
            f"hll_sketch_estimate(hll_union_agg({name}) over (order by txn_date))"
            f" as est_{name}_to_date"
            for name in metrics
        ),
    )


def approx_hub_accounts(edges: DataFrame, share: float = 0.002) -> DataFrame:
    """Find accounts that send or receive about ``share`` of all payments or more.

    Frequent-items sketches are sized for an error below ``share / 4``, and the threshold is
    ``0.75 * share``. Every account with at least ``share`` is therefore reported, and none with
    less than ``share / 2``.
    """
    key_by_direction = {"out": "from_account_key", "in": "to_account_key"}
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = aggregate(
        _with_merge_bucket(edges),
        ["merger"],
        "count(*) as n_edges",
        *(
            f"approx_top_k_accumulate({key}, {max_tracked}) as {key}"
            for key in key_by_direction.values()
        ),
    )
    merged_sketches = aggregate(
        partial_sketches,
        ["n_edges > 0 as has_edges"],
        "sum(n_edges) as n_edges",
        *(
            f"approx_top_k_combine({key}, {max_tracked}) as {key}"
            for key in key_by_direction.values()
        ),
    )
    directions = inline_rows(
        {"direction": text(direction), "top": f"approx_top_k_estimate({key}, {top_k})"}
        for direction, key in key_by_direction.items()
    )
    return (
        merged_sketches.selectExpr("n_edges", directions)
        .selectExpr(
            "inline(top) as (account_key, est_payments)", "direction", "n_edges"
        )
        .where(f"est_payments >= {double(0.75 * share)} * n_edges")
        .select("account_key", "direction", "est_payments", "n_edges")
    )


def _with_merge_bucket(edges: DataFrame) -> DataFrame:
    """Add a bucket id for a two-level merge, so no task gets a sketch from every input split."""
    return edges.selectExpr(
        "*", f"spark_partition_id() % {_SKETCH_MERGE_BUCKETS} as merger"
    )
