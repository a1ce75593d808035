"""Temporal holdout: repeat the standard run on a train period and a later test period."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame

from payrisk.functions.expressions import bigint, safe_divide, text, timestamp_literal
from payrisk.functions.frames import aggregate, run_concurrently, union
from payrisk.operators import evaluation, scope, scoring, tuning
from payrisk.operators.evaluation import count_hits, lift_expr, precision_recall_exprs
from payrisk.operators.timeline import both_legs
from payrisk.plans.run import Run
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize
from payrisk.sources.sinks import write_json_report

T = TypeVar("T")


class Holdout:
    """Runs detection and scoring on each period's payments in isolation.

    A period starts without history and has its own pairs, velocity threshold and ranks. Only the
    exchange rates are derived from the full ``run``.
    """

    def __init__(self, run: Run) -> None:
        self.spark = run.spark
        self.windows = {
            name: run.variant(period, keep=["scores"])
            for name, period in run.settings.periods().items()
        }

    def each(self, func: Callable[[Run], T]) -> dict[str, T]:
        """Apply ``func`` to both periods' runs concurrently."""
        jobs = (partial(func, run) for run in self.windows.values())
        return dict(zip(self.windows, run_concurrently(self.spark, *jobs)))

    def curves(self) -> DataFrame:
        """Return each period's cutoff curve."""
        return _union_periods(self.each(lambda run: run.cutoff_curve))

    def baselines(self) -> DataFrame:
        """Compare the four rankers in each period at the pinned cutoff's alert count."""
        return _union_periods(self.each(baselines_at_cutoff))

    def ablation(self) -> DataFrame:
        """Measure the effect of zeroing signal weights in each period."""
        return _union_periods(
            self.each(lambda run: tuning.signal_ablation(run.scores, run.settings))
        )

    def summary(self) -> DataFrame:
        """Evaluate each period at the pinned, own-budget and train-budget cutoffs."""
        budget_cutoffs = self.each(
            lambda run: evaluation.select_budget_cutoff(run.cutoff_curve)
        )

        def evaluate_period(name: str) -> DataFrame:
            run = self.windows[name]
            pinned = run.settings.alert_cutoff
            cutoffs = {
                "pinned": pinned,
                "own_budget": budget_cutoffs[name],
                "train_budget": budget_cutoffs["train"],
            }
            return _compute_operating_points(run, cutoffs)

        return _union_periods({name: evaluate_period(name) for name in self.windows})

    def write_reports(self, output_dir: str) -> DataFrame:
        """Write ``holdout_<period>.json`` for both periods and return the :meth:`summary`."""
        summary, baselines = run_concurrently(
            self.spark,
            lambda: materialize(self.summary(), "holdout-summary"),
            lambda: self.each(baselines_at_cutoff),
        )

        def write_report(name: str) -> None:
            operating_points = summary.where(f"window_name = '{name}'")
            report = _build_period_report(
                self.windows[name], operating_points, baselines[name]
            )
            write_json_report(report, f"{output_dir}/holdout_{name}.json")

        run_concurrently(
            self.spark, *(partial(write_report, name) for name in self.windows)
        )
        return summary


def holdout_edges(edges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the train and test edges, each tagged with its ``window_name``."""
    in_train, in_test = map(scope.in_window, settings.periods().values())
    return edges.where(f"{in_train} or {in_test}").selectExpr(
        "txn_id",
        f"if({in_train}, 'train', 'test') as window_name",
        "txn_ts",
        "from_account_key",
        "to_account_key",
        "amount_paid_usd",
        "amount_received_usd",
        "is_laundering",
    )


def holdout_overlap(edges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure account overlap between the periods. Labels and shares use all of ``edges``."""
    in_train, in_test = map(scope.in_window, settings.periods().values())
    accounts = aggregate(
        both_legs(edges),
        ["account_key"],
        f"bool_or({in_train}) as in_train",
        f"bool_or({in_test}) as in_test",
        "bool_or(is_laundering = 1) as is_laundering_account",
    )
    presence = {
        "train_only": "in_train and not in_test",
        "test_only": "in_test and not in_train",
        "both": "in_train and in_test",
    }
    conditions = [
        ({"presence": text(name)}, condition) for name, condition in presence.items()
    ]
    return count_hits(accounts, conditions).selectExpr(
        "presence",
        "flagged as n_accounts",
        "tp as n_illicit",
        f"{safe_divide('flagged', 'n_items')} as account_share",
        f"{safe_divide('tp', 'n_pos')} as illicit_share",
    )


def _union_periods(period_dfs: dict[str, DataFrame]) -> DataFrame:
    return union(
        df.selectExpr(f"'{name}' as window_name", "*")
        for name, df in period_dfs.items()
    )


def baselines_at_cutoff(run: Run) -> DataFrame:
    """Compare the four rankers, using the alert count at the run's pinned cutoff as the budget."""
    budget = run.scores.where(scoring.is_alert(run.settings)).count()
    comparison = evaluation.baseline_comparison(run.scores, [budget])
    return comparison.select("ranker", "alert_budget", "tp", "precision")


def _compute_operating_points(run: Run, cutoffs: dict[str, int | None]) -> DataFrame:
    conditions = [
        (
            {"operating_point": text(name), "cutoff": f"int({bigint(cutoff)})"},
            f"risk_score >= {bigint(cutoff)}",
        )
        for name, cutoff in cutoffs.items()
    ]
    edge_counts = aggregate(
        run.payment_edges,
        [],
        "struct(count(*) as total, count_if(is_laundering = 1) as illicit)",
    )
    operating_points = count_hits(run.scores, conditions).withColumn(
        "edges", edge_counts.scalar()
    )
    return operating_points.selectExpr(
        "operating_point",
        "cutoff",
        "edges.total as payments",
        "edges.illicit as illicit_payments",
        f"{bigint(run.velocity_limit)} as velocity_threshold",
        "n_items as n_accounts",
        "n_pos",
        "if(cutoff is null, null, flagged) as alerts",
        "if(cutoff is null, null, tp) as tp",
    ).selectExpr(
        "*",
        *precision_recall_exprs("alerts"),
        f"{safe_divide('alerts', 'n_accounts')} as alert_share",
        f"{lift_expr('alerts')} as lift",
    )


def _build_period_report(
    run: Run, operating_points: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Build a period's report as a single nested row."""

    def to_struct_array(df: DataFrame) -> Column:
        return aggregate(df, [], "sort_array(collect_list(struct(*)))").scalar()

    count_columns = (
        "payments",
        "illicit_payments",
        "velocity_threshold",
        "n_accounts",
        "n_pos",
    )
    header = operating_points.where("operating_point = 'pinned'").selectExpr(
        "window_name",
        f"{timestamp_literal(run.settings.window_start)} as window_start",
        f"{timestamp_literal(run.settings.window_end)} as window_end",
        *count_columns,
    )
    return header.withColumns(
        {
            "operating_points": to_struct_array(
                operating_points.drop("window_name", *count_columns)
            ),
            "curve": to_struct_array(run.cutoff_curve),
            "baselines": to_struct_array(baselines),
        }
    )
