"""Summary reports on the results of a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from payrisk.functions.expressions import (
    bigint,
    matching_condition_names,
    safe_divide,
    inline_rows,
    text,
    string_literals,
)
from payrisk.functions.frames import aggregate, create_small_dataframe, union
from payrisk.functions.quantiles import histogram_quantile
from payrisk.operators.attempts import UNCLASSIFIED_ID
from payrisk.operators.evaluation import lift_expr, precision_recall_exprs
from payrisk.operators.routes import ROUTE_KEY
from payrisk.operators.scoring import is_alert, get_top_risk_accounts
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import FAN_SIGNALS, RULES, SIGNALS

_TOP_K_VALUES = (10, 100)


def detector_counts(
    payment_flags: DataFrame,
    findings: Mapping[str, DataFrame],
    account_flags: DataFrame,
) -> DataFrame:
    """Count rows, findings (payments, accounts, cycles or routes) and accounts per detector."""
    hit_counts = aggregate(
        payment_flags,
        [],
        "count(*) as n_edges",
        *(f"count_if(flag_{r}) as {r}" for r in RULES),
    )
    account_counts = aggregate(
        account_flags, [], *(f"count_if(f_{s} = 1) as {s}" for s in SIGNALS)
    )
    route_count_expr = f"count(distinct {', '.join(ROUTE_KEY)}) as n_routes"
    metrics = union(
        [
            hit_counts.selectExpr(
                inline_rows({"detector": text(r), "n_rows": r} for r in RULES),
                "n_edges",
            ),
            account_counts.selectExpr(
                inline_rows({"detector": text(s), "n_accounts": s} for s in SIGNALS)
            ),
            aggregate(
                findings["scatter_gather"],
                [],
                "'scatter_gather' as detector",
                route_count_expr,
            ),
            *(
                aggregate(df, [], f"'{signal}' as detector", "count(*) as n_rows")
                for signal, df in findings.items()
            ),
        ]
    )
    fan_count_expr = (
        f"if(detector in ({string_literals(FAN_SIGNALS)}), max(n_accounts), null)"
    )
    return aggregate(
        metrics,
        ["detector"],
        "max(n_rows) as n_rows",
        f"coalesce({fan_count_expr}, max(n_routes), max(n_rows)) as n_findings",
        "max(n_accounts) as n_accounts",
        f"{safe_divide('max(n_rows)', 'max(n_edges)')} as flag_rate",
    )


def headline_metrics(
    scores: DataFrame, participants: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with operating point metrics, precision at k and attempt recall."""
    alert_condition = is_alert(settings)
    operating_point = aggregate(
        scores,
        [],
        "count(*) as n_accounts",
        "count_if(is_laundering_account) as n_pos",
        f"count_if({alert_condition}) as alerts",
        f"count_if({alert_condition} and is_laundering_account) as tp",
    )
    precision_exprs = (
        f"avg(if(risk_rank <= {k}, int(is_laundering_account), null))"
        for k in _TOP_K_VALUES
    )
    precision_at_k = aggregate(
        get_top_risk_accounts(scores, max(_TOP_K_VALUES)),
        [],
        f"array({', '.join(precision_exprs)})",
    )
    classified = participants.where(f"attempt_id <> {UNCLASSIFIED_ID}")
    participant_alerts = classified.join(
        scores.where(alert_condition), "account_key", "left"
    )
    attempts = aggregate(
        participant_alerts, ["attempt_id"], f"bool_or({alert_condition}) as caught"
    )
    attempt_counts = aggregate(
        attempts, [], "struct(count(*) as total, count_if(caught) as alerted)"
    )
    return operating_point.withColumns(
        {"top": precision_at_k.scalar(), "attempts": attempt_counts.scalar()}
    ).selectExpr(
        *operating_point.columns,
        "alerts - tp as fp",
        "n_pos - tp as fn",
        *precision_recall_exprs("alerts"),
        f"{lift_expr('alerts')} as lift_over_base_rate",
        *(
            f"top[{index}] as precision_top_{k}"
            for index, k in enumerate(_TOP_K_VALUES)
        ),
        "attempts.total as n_attempts",
        "attempts.alerted as n_attempts_alerted",
        f"{safe_divide('attempts.alerted', 'attempts.total')} as attempt_recall",
    )


def activity_bias(
    scores: DataFrame, settings: Settings = DEFAULTS, activity_percentile: float = 0.99
) -> DataFrame:
    """Compute the median payment count and number of high-activity accounts for five cohorts."""
    txn_count_expr = "n_txns_out + n_txns_in as size"
    threshold = (
        histogram_quantile(
            scores.selectExpr(txn_count_expr), [], "size", activity_percentile, "busy"
        )
        .first()
        .busy
    )
    top_cohort = f"top_{settings.ranked_list_size}"
    cohorts = {
        "all": "true",
        "alerted": is_alert(settings),
        "illicit": "is_laundering_account",
        "unflagged": "risk_score = 0",
    }
    members = union(
        [
            scores.selectExpr(
                f"explode({matching_condition_names(cohorts)}) as cohort",
                txn_count_expr,
            ),
            get_top_risk_accounts(scores, settings.ranked_list_size).selectExpr(
                f"'{top_cohort}' as cohort", txn_count_expr
            ),
        ]
    )
    # Payment counts have low cardinality, so a small histogram gives the exact median.
    cohort_stats = aggregate(
        aggregate(members, ["cohort", "size"], "count(*) as frequency"),
        ["cohort"],
        "sum(frequency) as n_accounts",
        f"sum(if(size >= {bigint(threshold)}, frequency, 0)) as n_busy",
        "percentile(size, 0.5, frequency) as median_txns",
    )
    cohort_rows = [{"cohort": cohort} for cohort in (*cohorts, top_cohort)]
    all_cohorts = create_small_dataframe(
        scores.sparkSession, cohort_rows, "cohort string"
    )
    return all_cohorts.join(cohort_stats, "cohort", "left").fillna(
        0, ["n_accounts", "n_busy"]
    )


def review_examples(ranked_alerts: DataFrame, top: int = 3) -> DataFrame:
    """Select the ``top`` labelled alerts and the highest-ranked false positive as examples."""
    columns = (
        "risk_rank",
        "account_key",
        "risk_score",
        "n_txns_out",
        "n_txns_in",
        "is_laundering_account",
    )
    top_alerts = ranked_alerts.where(f"risk_rank <= {top}")
    top_false_positive = (
        ranked_alerts.where("not is_laundering_account").orderBy("risk_rank").limit(1)
    )
    return union(
        [
            top_alerts.selectExpr("'rank' as selected_by", *columns),
            top_false_positive.selectExpr(
                "'top_false_positive' as selected_by", *columns
            ),
        ]
    )
