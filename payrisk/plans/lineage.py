"""Table lineage: the upstream tables and settings that each stored table depends on."""

from __future__ import annotations

from typing import NamedTuple

from payrisk.settings import Settings
from payrisk.signals import NETWORK_SIGNALS, RULES


class TableDependencies(NamedTuple):
    """A table's upstream tables and the settings it reads directly."""

    tables: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


_EDGES = ("payment_edges",)
_PAIRS = ("account_pairs",)

# In topological (build) order: every table is listed after its upstream tables.
LINEAGE = {
    "stage_payments": TableDependencies(),
    "stage_accounts": TableDependencies(),
    "stage_attempts": TableDependencies(),
    "fx_rates": TableDependencies(("stage_payments",), ("base_currency",)),
    "payments_usd": TableDependencies(("stage_payments", "fx_rates")),
    "payment_edges": TableDependencies(
        ("payments_usd",),
        (
            "exclude_self_transfers",
            "window_start",
            "window_end",
            "sample_rows",
            "sample_seed",
        ),
    ),
    "attempt_payments": TableDependencies(("stage_attempts", "stage_payments")),
    "structuring_band": TableDependencies(
        _EDGES, ("reporting_threshold_usd", "structuring_band_low_usd")
    ),
    "structuring_24h": TableDependencies(
        _EDGES,
        (
            "reporting_threshold_usd",
            "structuring_floor_usd",
            "structuring_min_payments",
            "structuring_window_hours",
        ),
    ),
    "pass_through": TableDependencies(
        _EDGES,
        (
            "pass_through_window_hours",
            "pass_through_max_retention",
            "pass_through_min_inflow_usd",
        ),
    ),
    "high_velocity": TableDependencies(
        _EDGES, ("velocity_window_hours", "velocity_percentile")
    ),
    "round_amount": TableDependencies(_EDGES, ("round_amount_unit",)),
    "cross_currency": TableDependencies(_EDGES),
    "payment_flags": TableDependencies((*_EDGES, *RULES)),
    "account_pairs": TableDependencies(_EDGES),
    "fan_out": TableDependencies(_PAIRS, ("graph_window_hours", "fan_k")),
    "fan_in": TableDependencies(_PAIRS, ("graph_window_hours", "fan_k")),
    "gather_scatter": TableDependencies(("fan_in", "fan_out"), ("graph_window_hours",)),
    "cycle_2": TableDependencies(_PAIRS, ("graph_window_hours",)),
    "cycle_3": TableDependencies(_PAIRS, ("graph_window_hours",)),
    "scatter_gather": TableDependencies(
        _PAIRS, ("graph_window_hours", "scatter_gather_k")
    ),
    "account_risk": TableDependencies(
        ("payment_flags", *NETWORK_SIGNALS), ("weights",)
    ),
    "ranked_accounts": TableDependencies(
        ("account_risk", "stage_accounts"), ("ranked_list_size",)
    ),
    "alert_evidence": TableDependencies(
        ("account_risk", "payment_flags", *NETWORK_SIGNALS),
        ("alert_cutoff", "evidence_items"),
    ),
    "cutoff_curve": TableDependencies(
        ("account_risk",), ("alert_cutoff", "alert_budget_share")
    ),
    "flag_performance": TableDependencies(("account_risk", "payment_flags")),
    "typology_recall": TableDependencies(
        ("account_risk", "attempt_payments"), ("alert_cutoff",)
    ),
    "baseline_comparison": TableDependencies(
        ("account_risk", "cutoff_curve"), ("extra_budgets",)
    ),
}


def find_affected_tables(before: Settings, after: Settings) -> list[str]:
    """Return the tables that read a changed setting and all downstream tables, in build order."""
    affected: list[str] = []
    for table, deps in LINEAGE.items():
        changed = any(
            getattr(before, name) != getattr(after, name) for name in deps.settings
        )
        if changed or any(upstream in affected for upstream in deps.tables):
            affected.append(table)
    return affected
