"""Evaluate scores and signals against the ground truth and baseline rankings.

Precision is ``tp / flagged``, recall is ``tp / positives`` and lift is precision over the base
rate. Every ratio is null where it would divide by zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from payrisk.functions.expressions import bigint, safe_divide, inline_rows, text
from payrisk.functions.frames import aggregate, union
from payrisk.functions.numbering import number_rows
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.operators.attempts import UNCLASSIFIED
from payrisk.operators.scoring import VOLUME, is_alert
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import RULES, SIGNALS, TYPOLOGY_SIGNALS

RANDOM_RANKER = "random_expected"

# Descending sort keys for each ranker; remaining ties are broken by ascending account key.
_RANKER_KEYS = {
    "model": ("risk_score", "n_flag_types", VOLUME),
    "txn_count": ("n_txns_out + n_txns_in", "0", "0"),
    "usd_volume": ("0", "0", VOLUME),
}
ORDERED_RANKERS = tuple(_RANKER_KEYS)
RANKERS = (*_RANKER_KEYS, RANDOM_RANKER)


def precision_recall_exprs(flagged: str, positives: str = "n_pos") -> list[str]:
    """Return the ``precision`` and ``recall`` SQL expressions for rows with a ``tp`` column."""
    return [
        f"{safe_divide('tp', flagged)} as precision",
        f"{safe_divide('tp', positives)} as recall",
    ]


def lift_expr(flagged: str, positives: str = "n_pos", items: str = "n_accounts") -> str:
    """Return the SQL expression for lift: precision divided by the base rate."""
    return safe_divide(safe_divide("tp", flagged), safe_divide(positives, items))


def cutoff_curve(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute alert metrics at each score above 0, marking the configured and budget cutoffs.

    The budget cutoff is the lowest that keeps alerts within ``alert_budget_share`` of all accounts.
    The unpartitioned windows see one row per distinct score, and twelve flags produce few scores.
    """
    by_score = aggregate(
        scores,
        ["risk_score as cutoff"],
        "count(*) as n",
        "count_if(is_laundering_account) as pos",
    )
    cumulative = by_score.selectExpr(
        "cutoff",
        "sum(n) over (order by cutoff desc) as alerts",
        "sum(pos) over (order by cutoff desc) as tp",
        "sum(n) over () as n_accounts",
        "sum(pos) over () as n_pos",
    ).where("cutoff > 0")
    alert_share = safe_divide("alerts", "n_accounts")
    cutoff_within_budget = (
        f"if({alert_share} <= double({settings.alert_budget_share!r}), cutoff, null)"
    )
    return cumulative.selectExpr(
        "cutoff",
        "alerts",
        "tp",
        "alerts - tp as fp",
        "n_pos - tp as fn",
        *precision_recall_exprs("alerts"),
        f"{alert_share} as alert_share",
        f"{lift_expr('alerts')} as lift_over_base_rate",
        "n_accounts",
        "n_pos",
        f"cutoff = {settings.alert_cutoff} as is_chosen_cutoff",
        f"cutoff = min({cutoff_within_budget}) over () as is_budget_rule_cutoff",
    )


def select_budget_cutoff(curve: DataFrame) -> int | None:
    """Return the budget cutoff of a :func:`cutoff_curve`, or None if no cutoff meets the budget."""
    row = curve.where("is_budget_rule_cutoff").first()
    return None if row is None else row.cutoff


def flag_performance(scores: DataFrame, payment_flags: DataFrame) -> DataFrame:
    """Compute precision, recall and lift for account-level signals and payment-level rules."""
    account_conditions = {signal: f"f_{signal} = 1" for signal in SIGNALS}
    payment_conditions = {rule: f"flag_{rule}" for rule in RULES}
    return union(
        [
            _evaluate_flags(
                scores, "account", account_conditions, "is_laundering_account"
            ),
            _evaluate_flags(
                payment_flags, "transaction", payment_conditions, "is_laundering = 1"
            ),
        ]
    )


def _evaluate_flags(
    items: DataFrame, level: str, flags: dict[str, str], is_positive: str
) -> DataFrame:
    labelled_conditions = [
        ({"flag_name": text(name)}, flag) for name, flag in flags.items()
    ]
    return count_hits(items, labelled_conditions, is_positive).selectExpr(
        f"'{level}' as level",
        "flag_name",
        "flagged",
        "tp",
        f"{safe_divide('flagged', 'n_items')} as flag_rate",
        *precision_recall_exprs("flagged"),
        f"{lift_expr('flagged', items='n_items')} as lift_over_base_rate",
    )


def count_hits(
    items: DataFrame,
    labelled_conditions: Iterable[tuple[Mapping[str, object], str]],
    is_positive: str = "is_laundering_account",
) -> DataFrame:
    """Count flagged ``items`` and true positives for several conditions in one pass.

    Each (label columns, condition) pair yields one row, even if ``items`` is empty. The row has the
    label columns, ``flagged``, ``tp``, and the totals ``n_items`` and ``n_pos``.
    """
    count_exprs, rows = [], []
    for index, (labels, condition) in enumerate(labelled_conditions):
        count_exprs += [
            f"count_if({condition}) as flagged_{index}",
            f"count_if(({condition}) and {is_positive}) as tp_{index}",
        ]
        rows.append({**labels, "flagged": f"flagged_{index}", "tp": f"tp_{index}"})
    totals = aggregate(
        items,
        [],
        "count(*) as n_items",
        f"count_if({is_positive}) as n_pos",
        *count_exprs,
    )
    return totals.selectExpr(inline_rows(rows), "n_items", "n_pos")


def typology_recall(
    participants: DataFrame, scores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute attempt and account recall per typology, for alerts and for its matching detector."""
    detectors = {name: signals for name, signals in TYPOLOGY_SIGNALS.items() if signals}
    match_condition = " or ".join(
        f"typology = '{name}' and f_{signal} = 1"
        for name, signals in detectors.items()
        for signal in signals
    )
    candidate_scores = KeyBloomFilter(participants, ["account_key"]).passed(scores)
    outcomes = participants.join(candidate_scores, "account_key", "left").selectExpr(
        "typology",
        f"{is_alert(settings)} as alerted",
        f"{match_condition} as matched",
        inline_rows(
            [
                {"unit": "'attempts'", "id": "string(attempt_id)"},
                {"unit": "'accounts'", "id": "account_key"},
            ]
        ),
    )
    unit_outcomes = aggregate(
        outcomes,
        ["typology", "unit", "id"],
        "bool_or(alerted) as alerted",
        "bool_or(matched) as matched",
    )
    unit_conditions = {"attempts": f"typology <> '{UNCLASSIFIED}'", "accounts": "true"}
    has_detector = f"typology in ({', '.join(map(text, detectors))})"
    count_exprs = []
    for unit, is_applicable in unit_conditions.items():
        count_exprs += [
            f"if({is_applicable}, count_if(unit = '{unit}'), null) as n_{unit}",
            f"if({is_applicable}, count_if(unit = '{unit}' and alerted), null) as n_{unit}_alerted",
            f"if({has_detector}, count_if(unit = '{unit}' and matched), null) as n_{unit}_matched",
        ]
    return aggregate(unit_outcomes, ["typology"], *count_exprs).selectExpr(
        "typology",
        "n_attempts",
        "n_attempts_alerted",
        f"{safe_divide('n_attempts_alerted', 'n_attempts')} as attempt_recall",
        "n_accounts",
        "n_accounts_alerted",
        f"{safe_divide('n_accounts_alerted', 'n_accounts')} as account_recall",
        f"{safe_divide('n_attempts_matched', 'n_attempts')} as matching_detector_attempt_recall",
        f"{safe_divide('n_accounts_matched', 'n_accounts')} as matching_detector_account_recall",
    )


def get_alert_budgets(curve: DataFrame, settings: Settings = DEFAULTS) -> list[int]:
    """Return the curve's alert counts and the configured extra budgets, deduplicated and sorted."""
    curve_budgets = (row.alerts for row in curve.select("alerts").collect())
    return sorted({*curve_budgets, *settings.extra_budgets})


def rank_accounts_by_ranker(scores: DataFrame) -> DataFrame:
    """Compute every account's rank (``place``) under each ``ranker`` in one distributed sort."""
    sort_keys = ("first_key", "second_key", "third_key")
    ranker_rows = inline_rows(
        {
            "ranker": text(name),
            **{key: f"double({value})" for key, value in zip(sort_keys, values)},
        }
        for name, values in _RANKER_KEYS.items()
    )
    return number_rows(
        scores.selectExpr("account_key", "is_laundering_account", ranker_rows),
        [*(f"-{key}" for key in sort_keys), "account_key"],
        "place",
        within=["ranker"],
    )


def baseline_comparison(scores: DataFrame, budgets: Iterable[int]) -> DataFrame:
    """Compare the illicit accounts found within each budget by the model and three baselines.

    A budget above the number of accounts gets only the random baseline's expected value.
    """
    ranked = rank_accounts_by_ranker(scores)
    count_exprs, rows = [], []
    for budget in budgets:
        expected_tp = (
            safe_divide(f"double({budget}) * n_pos", "n_accounts") if budget else "0"
        )
        tp_columns = {name: f"{name}_{budget}" for name in _RANKER_KEYS}
        count_exprs += [
            f"count_if(is_laundering_account and place <= {budget} and ranker = '{name}') as {tp}"
            for name, tp in tp_columns.items()
        ]
        rows += [
            {
                "alert_budget": bigint(budget),
                "ranker": text(name),
                "tp": f"double({tp})",
            }
            for name, tp in {**tp_columns, RANDOM_RANKER: expected_tp}.items()
        ]
    totals = aggregate(
        ranked,
        [],
        "count_if(ranker = 'model') as n_accounts",
        "count_if(ranker = 'model' and is_laundering_account) as n_pos",
        *count_exprs,
    )
    return (
        totals.selectExpr(inline_rows(rows), "n_accounts", "n_pos")
        .where(f"alert_budget <= n_accounts or ranker = '{RANDOM_RANKER}'")
        .selectExpr(
            "alert_budget",
            "ranker",
            "tp",
            "alert_budget - tp as fp",
            "n_pos - tp as fn",
            *precision_recall_exprs("alert_budget"),
            f"{lift_expr('alert_budget')} as lift_over_base_rate",
            "n_accounts",
            "n_pos",
        )
    )


def baseline_margin(comparison: DataFrame) -> DataFrame:
    """Pivot ``tp`` by ranker per budget; add the model's ratio to the best non-random baseline."""
    tp_columns = {name: f"{name}_tp" for name in _RANKER_KEYS} | {
        RANDOM_RANKER: "random_tp"
    }
    pivoted = aggregate(
        comparison,
        ["alert_budget"],
        *(
            f"max(if(ranker = '{name}', tp, null)) as {column}"
            for name, column in tp_columns.items()
        ),
    )
    margin = safe_divide("model_tp", "greatest(txn_count_tp, usd_volume_tp)")
    return pivoted.selectExpr("*", f"{margin} as model_vs_best_baseline")
