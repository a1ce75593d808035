"""Jobs that detect patterns and communities in the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import cycles, fans, pairs, routes, scoring, tuning
from payrisk.operators.graph import (
    communities,
    components,
    cores,
    layering,
    loops,
    neighbourhoods,
    suspicion,
    tracing,
)
from payrisk.queries.reading import open_run, resolve_output_dir
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize
from payrisk.sources.sinks import write_table


def account_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate payments into directed account pairs."""
    return pairs.account_pairs(open_run(spark, data_dir, settings).payment_edges)


def _pair_spans(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return pairs.aggregate_pair_spans(
        open_run(spark, data_dir, settings).scoped_payments
    )


def fan_out(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accounts that start paying many new receivers within days."""
    return fans.fan_out(
        materialize(_pair_spans(spark, data_dir, settings), "pairs"), settings
    )


def fan_in(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accounts that start receiving from many new senders within days."""
    return fans.fan_in(
        materialize(_pair_spans(spark, data_dir, settings), "pairs"), settings
    )


def gather_scatter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accounts that receive from many new senders and then pay many new receivers."""
    bursts = fans.fan_bursts(_pair_spans(spark, data_dir, settings), settings)
    return fans.gather_scatter(bursts, settings)


def fan_counterparties(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the new counterparties in each fan-in or fan-out and identify shared owners."""
    pairs_df = materialize(account_pairs(spark, data_dir, settings), "pairs")
    return fans.fan_counterparties(
        pairs_df, open_run(spark, data_dir).stage_accounts, settings
    )


def distinct_fan_peaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute peak fan-in and fan-out over all distinct counterparties, new or previously seen."""
    return fans.distinct_fan_peaks(
        open_run(spark, data_dir, settings).scoped_payments, settings
    )


def fan_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the fan detectors over a grid of counterparty thresholds and time windows."""
    return tuning.fan_threshold_sweep(
        open_run(spark, data_dir, settings).scoped_payments
    )


def cycle_2(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of accounts that pay each other at about the same time."""
    return cycles.cycle_2(account_pairs(spark, data_dir, settings), settings)


def cycle_3(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cycles of three accounts that are active at about the same time."""
    pairs_df = materialize(account_pairs(spark, data_dir, settings), "pairs")
    return cycles.cycle_3(pairs.build_pair_graph(pairs_df), settings)


def long_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cycles of four to six accounts, which ``cycle_2`` and ``cycle_3`` miss."""
    pairs_df = materialize(account_pairs(spark, data_dir, settings), "pairs")
    return loops.long_cycles(pairs.with_degrees(pairs_df), settings)


def payment_timed_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify three-account cycles whose payments traverse the cycle in chronological order."""
    run = open_run(spark, data_dir, settings)
    return tracing.payment_timed_cycles(
        run.cycle_3, run.account_pairs, run.payment_edges, settings
    )


def scatter_gather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find routes where funds flow from one source to one sink through several intermediaries."""
    pair_spans = materialize(_pair_spans(spark, data_dir, settings), "pairs")
    return routes.scatter_gather(pairs.build_pair_graph(pair_spans), settings)


def bipartite_blocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sender pairs that pay the same three or more receivers at about the same time."""
    pairs_df = materialize(account_pairs(spark, data_dir, settings), "pairs")
    return routes.bipartite_blocks(pairs_df, settings)


def layering_chains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find chains of individual payments that forward nearly the full amount at each hop."""
    run = open_run(spark, data_dir, settings, keep=["payment_edges"])
    return layering.layering_chains(run.payment_edges, settings)


def circular_flow_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find strongly connected components, within which funds can return to their origin."""
    return components.circular_flow_groups(_pair_spans(spark, data_dir, settings))


def dense_cores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's k-core number to identify dense subgraphs."""
    return cores.dense_cores(_pair_spans(spark, data_dir, settings))


def account_communities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect communities of accounts that transact mostly with each other."""
    return communities.detect_communities(_pair_spans(spark, data_dir, settings))


def alert_rings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group alerted accounts connected by payments so that one investigation covers each ring."""
    run = open_run(spark, data_dir, settings)
    return components.alert_rings(run.alerts, run.account_pairs)


def risk_propagation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank non-alerted accounts by the risk propagated from alerts along payment flows."""
    run = open_run(spark, data_dir, settings)
    return suspicion.risk_propagation(run.account_risk, run.account_pairs, settings)


def trace_funds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, origins: int = 10
) -> DataFrame:
    """Find all accounts that funds from the highest-risk accounts could have reached."""
    run = open_run(spark, data_dir, settings)
    return tracing.trace_funds(
        run.payment_edges, scoring.get_top_risk_accounts(run.scores, origins)
    )


def top_alert_subgraphs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the neighbourhood subgraph of each top-ranked account for visualisation."""
    run = open_run(spark, data_dir, settings, keep=["scores"])
    subgraphs = neighbourhoods.top_alert_subgraphs(
        run.scores, run.account_pairs, settings
    )
    return write_table(
        subgraphs, f"{resolve_output_dir(spark, output_dir)}/top_alert_subgraphs"
    )
