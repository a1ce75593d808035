"""Streaming monitors for the payment rules.

``rates`` and ``threshold`` are the batch outputs ``fx_rates`` and ``velocity_threshold``. They are
persisted when a monitor first starts and never updated, so they can be omitted on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.expressions import bigint
from payrisk.functions.frames import aggregate
from payrisk.operators import rules
from payrisk.operators.timeline import (
    MINUTE_KEY,
    aggregate_account_minutes,
    build_account_timeline,
    both_legs,
    combine_minutes,
    detect_hub_accounts,
    select_sent_legs,
    split_condition,
    with_trailing_totals,
)
from payrisk.settings import DEFAULTS, Settings
from payrisk.streaming.monitor import PaymentMonitor
from payrisk.streaming.tables import by_day

_HIT_SCHEMA = "txn_id bigint, from_account_key string, txn_ts timestamp_ntz"

# txn_id alone is unique. Sender and timestamp are immutable and let a batch look up its hits.
_HIT_KEY = ("from_account_key", "txn_ts", "txn_id")


class ScreeningMonitor(PaymentMonitor):
    """Records every hit for the three stateless rules."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        rates: DataFrame | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, state_dir, settings)
        self._convert = self._frozen_rates(rates)
        self._hits = self._log(
            "hits",
            "txn_id bigint, rule_name string, txn_ts timestamp_ntz, from_account_key string, "
            "to_account_key string, amount_paid_usd double",
        )

    def _update(self, payments: DataFrame, batch_id: int) -> None:
        self._hits.append(
            batch_id, rules.find_screening_hits(self._convert(payments), self.settings)
        )

    def result(self) -> DataFrame:
        return self._hits.read()


class StructuringMonitor(PaymentMonitor):
    """Maintains ``structuring_24h`` hits; late payments can add hits or increase their totals."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        rates: DataFrame | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, state_dir, settings)
        self._convert = self._frozen_rates(rates)
        self._parts = self._history(
            "txn_id bigint, amount_paid_usd double", settings.structuring_window_hours
        )
        self._hits = self._table(
            "hits",
            f"{_HIT_SCHEMA}, n_txns_24h bigint, usd_24h double",
            _HIT_KEY,
            by_day("txn_ts"),
        )

    def _update(self, payments: DataFrame, batch_id: int) -> None:
        candidates = self._convert(payments).where(split_condition(self.settings))
        revision = self._parts.add(batch_id, select_sent_legs(candidates))
        edges = revision.context.withColumnRenamed("account_key", "from_account_key")
        hits = rules.structuring_24h(edges, self.settings)
        self._hits.upsert(batch_id, revision.affected(hits, "from_account_key"))

    def result(self) -> DataFrame:
        return self._hits.current()


class PassThroughMonitor(PaymentMonitor):
    """Maintains ``pass_through`` hits; late payments can insert, update or retract a hit."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        rates: DataFrame | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, state_dir, settings)
        self._convert = self._frozen_rates(rates)
        self._legs = self._history(
            "txn_id bigint, sent boolean, amount_paid_usd double, amount_received_usd double",
            settings.pass_through_window_hours,
        )
        self._hits = self._table(
            "hits",
            f"{_HIT_SCHEMA}, in_usd_48h double, out_usd_48h double",
            _HIT_KEY,
            by_day("txn_ts"),
        )

    def _update(self, payments: DataFrame, batch_id: int) -> None:
        revision = self._legs.add(batch_id, both_legs(self._convert(payments)))
        legs = revision.wider_context()
        hubs = detect_hub_accounts(revision.opened, lambda df: df)
        timeline = build_account_timeline(
            legs, self.settings, rules.PASS_THROUGH_MEASURES, hubs
        )
        edges = legs.where("sent").withColumnRenamed("account_key", "from_account_key")
        hits = rules.pass_through(edges, self.settings, timeline)
        stale_hits = revision.stale(self._hits, batch_id - 1)
        self._hits.upsert(
            batch_id, revision.affected(hits, "from_account_key"), stale_hits
        )

    def result(self) -> DataFrame:
        return self._hits.current()


class VelocityMonitor(PaymentMonitor):
    """Maintains one row per sender whose rolling payment count has breached a fixed threshold."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        threshold: DataFrame | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, state_dir, settings)
        self._limit = self._frozen_limit(threshold)
        self._minutes = self._history(
            "n_txns_out bigint", settings.velocity_window_hours
        )
        self._breaches = self._table(
            "breaches",
            "account_key string, txn_ts timestamp_ntz, n_txns_out bigint, n_out_24h bigint",
            MINUTE_KEY,
        )
        self._senders = self._table(
            "senders",
            "account_key string, first_breach_ts timestamp_ntz, n_breaches bigint, "
            "peak_out_24h bigint, frozen_threshold bigint",
            ["account_key"],
        )

    def _update(self, payments: DataFrame, batch_id: int) -> None:
        minute_counts = aggregate_account_minutes(
            select_sent_legs(payments), self.settings, ["n_txns_out"]
        )
        revision = self._minutes.add(batch_id, minute_counts)
        timeline = with_trailing_totals(
            combine_minutes(revision.context), self.settings
        )
        breaches = revision.affected(
            timeline.where(rules.exceeds_velocity_limit(self._limit))
        )
        changed_accounts = self._breaches.upsert(batch_id, breaches).select(
            "account_key"
        )
        senders = aggregate(
            self._breaches.matching(changed_accounts, batch_id),
            ["account_key"],
            "min(txn_ts) as first_breach_ts",
            "sum(n_txns_out) as n_breaches",
            "max(n_out_24h) as peak_out_24h",
            f"{bigint(self._limit)} as frozen_threshold",
        )
        self._senders.upsert(batch_id, senders)

    def result(self) -> DataFrame:
        return self._senders.current()
