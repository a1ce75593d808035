"""The DAG of a monitoring run: each table is defined once in terms of its upstream tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import Future
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame

from payrisk.functions.expressions import bigint, string_literals
from payrisk.functions.frames import run_concurrently, union
from payrisk.operators import (
    attempts,
    currency,
    cycles,
    evaluation,
    evidence,
    fans,
    pairs,
    routes,
    rules,
    scope,
    scoring,
    staging,
)
from payrisk.operators.timeline import both_legs, detect_hub_accounts
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import NETWORK_SIGNALS
from payrisk.sources.inputs import RawInputs
from payrisk.sources.scratch import materialize

# Small tables that are read more than once, or can be computed concurrently with other steps.
_ALWAYS_MATERIALIZED = (
    "stage_attempts",
    "sender_verdicts",
    "pair_totals",
    "fan_bursts",
    "gather_scatter",
    "cycle_2",
    "cycle_3",
    "scatter_gather",
    "account_totals",
    "alerted",
    "typology_participants",
)


def once(compute: Callable[[Any], Any]) -> property:
    """Define a thread-safe cached property on :class:`Run`, computed once on first access."""
    return property(
        wraps(compute)(lambda run: run.result(compute.__name__, partial(compute, run)))
    )


class Run:
    """Lazily computed results for one set of inputs and settings.

    A few small tables are materialized in the shared scratch directory, along with any listed in
    ``keep``. All others stay lazy, so Spark reads only the rows and columns they need. To query
    a run repeatedly, add ``payment_edges``, ``timeline`` and ``scores`` to ``keep``.
    """

    def __init__(
        self,
        inputs: RawInputs,
        settings: Settings = DEFAULTS,
        keep: Collection[str] = (),
    ) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.settings = settings
        self._kept = {*_ALWAYS_MATERIALIZED, *keep}
        self._results: dict[str, Future] = {}

    def result(self, name: str, compute: Callable[[], Any]) -> Any:
        """Compute ``name`` on the first call; other callers get the same value or exception."""
        future: Future = Future()
        if self._results.setdefault(name, future) is future:
            try:
                future.set_result(self._produce(name, compute))
            except BaseException as exc:
                future.set_exception(exc)
                raise
        return self._results[name].result()

    def _produce(self, name: str, compute: Callable[[], Any]) -> Any:
        return materialize(compute(), name) if name in self._kept else compute()

    def together(self, *names: str) -> list[Any]:
        """Return the named results, running their Spark jobs concurrently."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def variant(self, settings: Settings, keep: Collection[str] = ()) -> Run:
        """Create a run with different settings that reuses this run's raw payments and FX rates."""
        new_run = Run(self.inputs, settings, keep)
        shared = ["raw_payments"]
        if settings.base_currency == self.settings.base_currency:
            shared.append("converter")
        self.together(*shared)
        new_run._results.update({name: self._results[name] for name in shared})
        return new_run

    # Staging

    @once
    def raw_payments(self) -> DataFrame:
        """The raw payment lines from the source."""
        return self.inputs.payments()

    @once
    def raw_accounts(self) -> DataFrame:
        """The raw account lines from the source."""
        return self.inputs.accounts()

    @once
    def attempt_records(self) -> DataFrame:
        """The payment lines of the attempts file, matched to their headers."""
        return attempts.attempt_records(self.inputs.attempt_lines())

    @once
    def stage_payments(self) -> DataFrame:
        """The valid payments with typed columns."""
        return staging.stage_payments(self.raw_payments)

    @once
    def stage_accounts(self) -> DataFrame:
        """The accounts, deduplicated by key."""
        return staging.stage_accounts(self.raw_accounts)

    @once
    def stage_attempts(self) -> DataFrame:
        """The valid payment lines of the labelled attempts."""
        return attempts.stage_attempts(self.attempt_records)

    @once
    def quarantined_payments(self) -> DataFrame:
        """The payment lines that failed validation."""
        return staging.quarantined_payments(self.raw_payments)

    @once
    def quarantined_accounts(self) -> DataFrame:
        """The account lines that failed validation."""
        return staging.quarantined_accounts(self.raw_accounts)

    @once
    def quarantined_attempts(self) -> DataFrame:
        """The attempt lines that failed validation."""
        return attempts.quarantined_attempts(self.attempt_records)

    @once
    def conversions(self) -> DataFrame:
        """Cross-currency payments, filtered first so that only this small subset is validated."""
        return staging.stage_payments(self.raw_payments.where("pay_cur <> recv_cur"))

    @once
    def fx_rates(self) -> DataFrame:
        """The FX rates implied by all payments, regardless of the run's scope."""
        return currency.fx_rates(self.conversions, self.settings)

    @once
    def converter(self) -> currency.Converter:
        """The currency converter built from ``fx_rates``."""
        return currency.Converter(self.fx_rates)

    @once
    def payments_usd(self) -> DataFrame:
        """The staged payments with their USD amounts."""
        return self.converter(self.stage_payments)

    @once
    def scoped_payments(self) -> DataFrame:
        """The staged payments in scope for detection, before currency conversion."""
        lines = self.inputs.for_parsing(
            scope.filter_lines_by_window(self.raw_payments, self.settings)
        )
        return scope.in_scope(staging.stage_payments(lines), self.settings)

    @once
    def payment_edges(self) -> DataFrame:
        """The scoped payments as graph edges."""
        return self.converter(self.scoped_payments).select(*scope.EDGE_COLUMNS)

    def payments_sent_during(self, sender_minutes: DataFrame) -> DataFrame:
        """Return a superset of the scoped payments in ``sender_minutes``.

        Unless the run is sampled, raw lines are prefiltered to avoid validating unrelated ones.
        """
        if self.settings.sample_rows is not None:
            return self.scoped_payments
        lines = materialize(
            scope.filter_lines_by_sender_minute(self.raw_payments, sender_minutes),
            "sent-lines",
        )
        return scope.in_scope(staging.stage_payments(lines), self.settings)

    @once
    def attempt_payments(self) -> DataFrame:
        """Attempt lines joined to payments."""
        return attempts.attempt_payments(
            *self.together("stage_attempts", "stage_payments")
        )

    # Payment rules

    @once
    def hubs(self) -> list[str] | None:
        """The accounts with very high payment counts, detected without validating all lines."""
        return detect_hub_accounts(
            self.raw_payments, lambda raw: both_legs(staging.stage_payments(raw))
        )

    @once
    def hub_edges(self) -> DataFrame:
        """A superset of the hub accounts' edges, built without revalidating other lines."""
        if (
            not self.hubs
            or "payment_edges" in self._kept
            or self.settings.sample_rows is not None
        ):
            return self.payment_edges
        account_numbers = string_literals(key.partition("_")[2] for key in self.hubs)
        lines = self.raw_payments.where(
            f"from_acct in ({account_numbers}) or to_acct in ({account_numbers})"
        )
        return self.converter(
            scope.in_scope(staging.stage_payments(lines), self.settings)
        )

    @once
    def conduits(self) -> DataFrame | None:
        """Pass-through candidates, whose inflow must be tracked; ``None`` means all accounts."""
        return rules.find_pass_through_candidates(self.account_totals, self.settings)

    @once
    def timeline(self) -> DataFrame:
        """Trailing-window totals for each minute in which an account sends a payment."""
        edges, hubs, candidates = self.together("payment_edges", "hubs", "conduits")
        return rules.build_shared_timeline(
            edges, self.settings, hubs, self.hub_edges, candidates
        )

    @once
    def sender_verdicts(self) -> DataFrame:
        """Each sender's peak velocity and its structuring and pass-through flags."""
        return rules.sender_verdicts(self.timeline, self.settings)

    @once
    def velocity_limit(self) -> int | None:
        """The velocity threshold derived from this run's data."""
        return rules.velocity_limit(self.sender_verdicts, self.settings)

    @once
    def structuring_band(self) -> DataFrame:
        """Payments just under the reporting threshold."""
        return rules.structuring_band(self.payment_edges, self.settings)

    @once
    def structuring_24h(self) -> DataFrame:
        """Payments that complete a structuring pattern within the trailing window."""
        return rules.structuring_24h(self.payment_edges, self.settings, self.timeline)

    @once
    def pass_through(self) -> DataFrame:
        """Payments that forward recently received funds."""
        return rules.pass_through(self.payment_edges, self.settings, self.timeline)

    @once
    def high_velocity(self) -> DataFrame:
        """Payments sent above the velocity threshold."""
        return rules.high_velocity(
            self.payment_edges, self.timeline, self.velocity_limit
        )

    @once
    def round_amount(self) -> DataFrame:
        """Round-amount payments."""
        return rules.round_amount(self.payment_edges, self.settings)

    @once
    def cross_currency(self) -> DataFrame:
        """Payments sent and received in different currencies."""
        return rules.cross_currency(self.payment_edges)

    @once
    def payment_flags(self) -> DataFrame:
        """Every edge with its six rule flags."""
        edges = self.payment_edges
        return rules.payment_flags(
            edges, self.timeline, self.velocity_limit, self.settings
        )

    # Network typologies

    @once
    def pair_totals(self) -> DataFrame:
        """Edges aggregated by account pair, in one pass shared by the graph and scoring."""
        return scoring.pair_totals(self.payment_edges, self.settings)

    @once
    def account_pairs(self) -> DataFrame:
        """The edge list of the account-pair graph."""
        return self.pair_totals.select(*pairs.PAIR_COLUMNS)

    @once
    def account_totals(self) -> DataFrame:
        """Pair totals aggregated by account, in one pass shared by the rules, graph and scoring."""
        return scoring.account_totals(self.pair_totals)

    @once
    def degrees(self) -> DataFrame:
        """Each account's in-degree and out-degree."""
        return self.account_totals.select("account_key", "n_in", "n_out")

    @once
    def graph(self) -> pairs.PairGraph:
        """The account-pair graph, prepared for path searches."""
        return pairs.build_pair_graph(self.account_pairs, degrees=self.degrees)

    @once
    def fan_bursts(self) -> DataFrame:
        """Fan-out and fan-in bursts by account and minute."""
        return fans.fan_bursts(self.account_pairs, self.settings, degrees=self.degrees)

    @once
    def fan_out(self) -> DataFrame:
        """Fan-out events."""
        return fans.explode_fan_events(self.fan_bursts, "fan_out")

    @once
    def fan_in(self) -> DataFrame:
        """Fan-in events."""
        return fans.explode_fan_events(self.fan_bursts, "fan_in")

    @once
    def gather_scatter(self) -> DataFrame:
        """Accounts with a fan-in followed by a fan-out."""
        return fans.gather_scatter(self.fan_bursts, self.settings)

    @once
    def cycle_2(self) -> DataFrame:
        """Two-account cycles."""
        return cycles.cycle_2(
            cycles.prefilter_reciprocal_pairs(self.account_pairs), self.settings
        )

    @once
    def cycle_3(self) -> DataFrame:
        """Three-account cycles."""
        return cycles.cycle_3(self.graph, self.settings)

    @once
    def scatter_gather(self) -> DataFrame:
        """The paths of all scatter-gather routes."""
        return routes.scatter_gather(self.graph, self.settings)

    @once
    def findings(self) -> dict[str, DataFrame]:
        """The results of the six network typology detectors, keyed by name."""
        return dict(zip(NETWORK_SIGNALS, self.together(*NETWORK_SIGNALS)))

    # Scoring and evidence

    @once
    def account_activity(self) -> DataFrame:
        """Sent and received totals for each active account."""
        return self.account_totals.select("account_key", *scoring.ACTIVITY_COLUMNS)

    @once
    def signals(self) -> DataFrame:
        """The signals triggered by each account, computed without payment-level detail."""
        threshold, findings = self.together("velocity_limit", "findings")
        non_fan_findings = {
            name: df
            for name, df in findings.items()
            if name not in fans.FAN_ACCOUNT_COLUMNS
        }
        velocity_expr = f"peak_out_24h > {bigint(threshold)} as high_velocity"
        return union(
            [
                rules.unpivot_rule_signals(self.pair_totals, "from_account_key"),
                rules.unpivot_rule_signals(
                    self.sender_verdicts.selectExpr("*", velocity_expr), "account_key"
                ),
                self.fan_bursts.selectExpr("account_key", "detector as signal"),
                scoring.extract_network_signals(non_fan_findings),
            ]
        )

    @once
    def account_flags(self) -> DataFrame:
        """Every active account with its twelve flags and its activity."""
        return scoring.account_flags(*self.together("account_activity", "signals"))

    @once
    def scores(self) -> DataFrame:
        """Every active account with its risk score, before ranking."""
        return scoring.with_risk_scores(self.account_flags, self.settings)

    @once
    def account_risk(self) -> DataFrame:
        """Every active account with its risk score and rank."""
        return scoring.account_risk(
            scoring.with_risk_scores(self.account_flags, self.settings)
        )

    @once
    def alerts(self) -> DataFrame:
        """The accounts scoring at or above the alert cutoff."""
        return scoring.alerts(self.scores, self.settings)

    @once
    def ranked_accounts(self) -> DataFrame:
        """The top-ranked accounts for analyst review."""
        return scoring.ranked_accounts(
            *self.together("scores", "stage_accounts"), self.settings
        )

    @once
    def alerted(self) -> DataFrame:
        """Alerted account keys, used to limit evidence ranking to this small subset."""
        return self.scores.where(scoring.is_alert(self.settings)).select("account_key")

    @once
    def payment_evidence(self) -> DataFrame:
        """The largest flagged payments of each alerted account."""
        return evidence.payment_evidence(
            *self.together("payment_flags", "alerted"), self.settings
        )

    @once
    def network_evidence(self) -> DataFrame:
        """Each alerted account's earliest roles in network findings."""
        return evidence.network_evidence(
            *self.together("findings", "alerted"), self.settings
        )

    @once
    def alert_evidence(self) -> DataFrame:
        """The combined score, payment and network evidence for each alert."""
        payments, network = self.together("payment_evidence", "network_evidence")
        signals = evidence.score_evidence(self.scores, self.settings)
        return evidence.alert_evidence(
            self.alerts, signals, payments, network, self.settings
        )

    # Evaluation

    @once
    def cutoff_curve(self) -> DataFrame:
        """Alert volume and performance metrics at every cutoff."""
        return evaluation.cutoff_curve(self.scores, self.settings)

    @once
    def flag_performance(self) -> DataFrame:
        """Performance metrics for each signal and rule."""
        return evaluation.flag_performance(*self.together("scores", "payment_flags"))

    @once
    def typology_participants(self) -> DataFrame:
        """The accounts involved in each labelled attempt."""
        inputs = self.together("stage_attempts", "stage_payments", "scoped_payments")
        return attempts.typology_participants(*inputs)

    @once
    def typology_recall(self) -> DataFrame:
        """Detection recall for each typology."""
        inputs = self.together("typology_participants", "scores")
        return evaluation.typology_recall(*inputs, self.settings)

    @once
    def baseline_comparison(self) -> DataFrame:
        """The risk score compared with naive baseline rankers at equal alert budgets."""
        budgets = evaluation.get_alert_budgets(self.cutoff_curve, self.settings)
        return evaluation.baseline_comparison(self.scores, budgets)


class RulesRun(Run):
    """A run for the payment rules only, where aggregating pairs would cost more than it saves."""

    conduits = None
