"""Learn signal weights, scores and peer groups with Spark ML instead of setting them manually."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.expressions import double, inline_rows, text
from payrisk.functions.frames import aggregate, hot_join
from payrisk.functions.numbering import number_rows
from payrisk.operators.pairs import PAIR_KEY
from payrisk.operators.scoring import RISK_ORDER, TOTALS
from payrisk.operators.timeline import payment_conditions, split_condition
from payrisk.settings import DEFAULTS, Settings
from payrisk.signals import FLAG_COLUMNS, SIGNALS
from payrisk.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Pseudo-count used to smooth each payment format's illicit rate towards the overall rate.
_FORMAT_PRIOR = 20
_FORMAT_FOLDS = 5

# Linear spline knots on the log amount, at about 400, 3,000 and 22,000 USD.
_AMOUNT_KNOTS = (6, 8, 10)


def learned_signal_weights(
    flags: DataFrame, status: DataFrame, penalty: float = 0.005
) -> DataFrame:
    """Fit logistic regression weights for the twelve flags on escalated and cleared accounts.

    Minimises the mean log loss plus ``penalty`` times the squared weights. Accounts are
    pre-aggregated by flag pattern and outcome, so the fit iterates over at most 8,192 weighted
    rows. The weights are null unless both outcomes are present.
    """
    labelled = status.where("outcome in ('escalate', 'clear')").join(
        flags, "account_key"
    )
    patterns, metrics = materialize_with_metrics(
        aggregate(
            labelled,
            [*FLAG_COLUMNS, "int(outcome = 'escalate') as label"],
            "count(*) as n",
        ),
        "flag-patterns",
        both_outcomes="min(label) < max(label)",
    )
    term_exprs = {**dict(zip(SIGNALS, FLAG_COLUMNS)), "intercept": "1"}
    weights = ["double(null)"] * len(term_exprs)
    if metrics["both_outcomes"]:
        regression = LogisticRegression(
            weightCol="n",
            regParam=2 * penalty,
            standardization=False,
            maxIter=500,
            tol=1e-9,
        )
        model = regression.fit(_with_features(patterns, FLAG_COLUMNS))
        _warn_if_not_converged(regression, model.summary.totalIterations)
        weights = [
            double(weight)
            for weight in (*model.coefficients.toArray(), model.intercept)
        ]
    counts = aggregate(
        patterns,
        [],
        *(
            f"coalesce(sum(n * {flag}), 0) as {term}_all"
            for term, flag in term_exprs.items()
        ),
        *(
            f"coalesce(sum(n * {flag} * label), 0) as {term}_up"
            for term, flag in term_exprs.items()
        ),
    )
    return counts.selectExpr(
        inline_rows(
            {
                "term": text(t),
                "weight": w,
                "n_accounts": f"{t}_all",
                "n_escalated": f"{t}_up",
            }
            for t, w in zip(term_exprs, weights)
        )
    )


def learned_account_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train on one period's scored accounts and predict laundering probability in a later period."""
    features = [
        *FLAG_COLUMNS,
        *map(_quantized_log_expr, TOTALS),
        "n_txns_out = 0",
        "n_txns_in = 0",
        *_amount_spline_exprs("try_divide(usd_out, n_txns_out)"),
        *_amount_spline_exprs("try_divide(usd_in, n_txns_in)"),
    ]
    scored = _fit_and_score(train, test, "is_laundering_account", features)
    return scored.select(
        "account_key", "probability", "risk_score", "is_laundering_account"
    )


def learned_payment_scores(
    train: DataFrame, test: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on one period's edges and predict the laundering probability of later payments.

    Payment format is target-encoded by its illicit rate in the training data, which supports any
    number of formats. Unseen formats fall back to the overall rate.
    """
    train, test = _with_format_risk(train, test)
    features = [
        "format_risk",
        *payment_conditions(settings).values(),
        split_condition(settings),
        "amount_paid_usd is null",
        *_amount_spline_exprs("amount_paid_usd"),
        "n_txns = 1",
        _quantized_log_expr("n_txns"),
    ]
    scored = _fit_and_score(
        *map(_with_pair_counts, (train, test)), "is_laundering", features
    )
    return scored.select("txn_id", "probability", "is_laundering")


def _with_format_risk(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``format_risk``, the log ratio of a format's illicit rate to the overall rate.

    Training rows are encoded out-of-fold to prevent target leakage, which would make every rare
    format appear predictive.
    """
    format_id_expr = "xxhash64(payment_format) as format_id"
    train = train.selectExpr(
        "*", format_id_expr, f"pmod(xxhash64(txn_id), {_FORMAT_FOLDS}) as fold"
    )
    count_exprs = (
        "count(is_laundering) as n",
        "count_if(is_laundering = 1) as n_illicit",
    )
    fold_counts, metrics = materialize_with_metrics(
        aggregate(train, ["format_id", "fold"], *count_exprs),
        "format-folds",
        share="double(coalesce(sum(n_illicit), 0) + 1) / (coalesce(sum(n), 0) + 2)",
    )
    base_rate = double(metrics["share"])

    def build_risk_expr(n_illicit: str, n: str) -> str:
        smoothed_rate = (
            f"({n_illicit} + {_FORMAT_PRIOR} * {base_rate}) / ({n} + {_FORMAT_PRIOR})"
        )
        return f"rint(8 * ln({smoothed_rate} / {base_rate})) / 8 as format_risk"

    out_of_fold_counts = (
        f"sum({n}) over (partition by format_id) - {n}" for n in ("n_illicit", "n")
    )
    train_encoding = fold_counts.selectExpr(
        "format_id", "fold", build_risk_expr(*out_of_fold_counts)
    )
    test_encoding = aggregate(
        fold_counts, ["format_id"], build_risk_expr("sum(n_illicit)", "sum(n)")
    )
    return (
        hot_join(train, train_encoding, ["format_id", "fold"], "left"),
        hot_join(
            test.selectExpr("*", format_id_expr), test_encoding, ["format_id"], "left"
        ),
    )


def _warn_if_not_converged(
    estimator: LogisticRegression | KMeans, n_iterations: int
) -> None:
    if n_iterations >= estimator.getMaxIter():
        log.warning(
            "%s had not converged after %d steps",
            type(estimator).__name__,
            n_iterations,
        )


def _with_pair_counts(edges: DataFrame) -> DataFrame:
    """Add ``n_txns``, the payment count of each edge's account pair in the same period."""
    return hot_join(
        edges, aggregate(edges, PAIR_KEY, "count(*) as n_txns"), PAIR_KEY, "left"
    )


def learned_peer_groups(
    scores: DataFrame, n_groups: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster accounts by their standardised log activity, and rank them within each cluster."""
    log_features = [_log(total) for total in TOTALS]
    moments = aggregate(
        scores, [], *(f"array(avg({c}), stddev_pop({c}))" for c in log_features)
    )
    scaled_features = [
        f"({feature} - {double(mean)}) / {double(stddev)}"
        for feature, (mean, stddev) in zip(log_features, moments.first())
        if stddev
    ]
    if scaled_features:
        features_df = _with_features(scores, scaled_features)
        kmeans = KMeans(
            k=n_groups, seed=seed, maxIter=40, tol=0.01, predictionCol="peer_group"
        )
        model = kmeans.fit(features_df)
        _warn_if_not_converged(kmeans, model.summary.numIter)
        clustered = model.transform(features_df)
    else:
        clustered = scores.selectExpr("*", "0 as peer_group")
    ranked = number_rows(
        clustered.select(
            "account_key", "peer_group", "risk_score", "n_flag_types", *TOTALS
        ),
        RISK_ORDER,
        "peer_rank",
        within=["peer_group"],
    )
    return ranked.select("account_key", "risk_score", "peer_group", "peer_rank")


def _log(value: str) -> str:
    """Return SQL for ``ln(1 + value)``, clamped to stay finite. Nulls and negatives count as 0."""
    return f"log1p(least(greatest(double({value}), 0), 1e300))"


def _quantized_log_expr(value: str) -> str:
    """Round :func:`_log` to the nearest 0.25 so that many rows share the same feature values."""
    return f"rint(4 * {_log(value)}) / 4"


def _amount_spline_exprs(amount: str) -> list[str]:
    log_amount = _quantized_log_expr(amount)
    return [
        log_amount,
        *(f"greatest({log_amount} - {knot}, 0)" for knot in _AMOUNT_KNOTS),
    ]


def _numeric_feature_expr(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"


def _with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_array = F.expr(f"array({', '.join(map(_numeric_feature_expr, features))})")
    return df.withColumn("features", array_to_vector(feature_array))


def _fit_and_score(
    train: DataFrame, test: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on ``train`` and add ``probability`` to ``test``.

    If ``train`` has only one class, that class is predicted; with no labels, the probability is 0.
    Training rows with identical features are pre-aggregated, so the fit scans the data only once.
    """
    feature_cols = [f"x{index}" for index in range(len(features))]
    labelled = train.where(f"{label_col} is not null").selectExpr(
        f"double({label_col}) as label",
        *(f"{_numeric_feature_expr(f)} as {x}" for f, x in zip(features, feature_cols)),
    )
    pattern_counts = aggregate(labelled, ["label", *feature_cols], "count(*) as n")
    patterns, label_range = materialize_with_metrics(
        pattern_counts.sortWithinPartitions("label", *feature_cols),
        "feature-patterns",
        lowest="coalesce(min(label), 0)",
        highest="coalesce(max(label), 0)",
    )
    if label_range["lowest"] == label_range["highest"]:
        return test.selectExpr("*", f"{double(label_range['lowest'])} as probability")
    regression = LogisticRegression(weightCol="n", regParam=1e-3, maxIter=50, tol=1e-4)
    model = regression.fit(_with_features(patterns, feature_cols))
    _warn_if_not_converged(regression, model.summary.totalIterations)

    # Score with a SQL expression to stay within codegen and avoid shipping the model to executors.
    terms = (
        f"{double(w)} * {_numeric_feature_expr(f)}"
        for w, f in zip(model.coefficients.toArray(), features)
    )
    margin = " + ".join([double(model.intercept), *terms])
    return test.selectExpr("*", f"1 / (1 + exp(-({margin}))) as probability")
