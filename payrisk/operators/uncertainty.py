"""Bootstrap confidence intervals for comparing rankers (Efron, 1979).

A resample's metrics depend only on its account counts by label and by which rankers select them.
Accounts are therefore aggregated once into a small contingency table, and resamples are multinomial
draws over its cells. The resampling cost is independent of the number of accounts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from payrisk.functions.expressions import bigint
from payrisk.functions.frames import aggregate, create_small_dataframe
from payrisk.operators.evaluation import ORDERED_RANKERS, rank_accounts_by_ranker

_SCHEMA = "alert_budget long, ranker string, metric string, estimate double, low double, high double"


def metric_intervals(
    scores: DataFrame,
    budgets: Iterable[int],
    confidence: float = 0.95,
    n_resamples: int = 20_000,
) -> DataFrame:
    """Estimate precision, recall, lift and the model's true-positive lead, with confidence intervals.

    Resamples are seeded, match the dataset in size and are shared by all rankers; accounts are not
    re-ranked. Each metric ignores resamples where its denominator is zero, and is null if the
    denominator is zero on the observed data. Budgets above the number of accounts are skipped.
    """
    if not 0 < confidence < 1 or n_resamples < 100:
        raise ValueError(
            "confidence must lie between 0 and 1, with 100 resamples or more"
        )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    rows = []
    for budget, cells in groupby(
        sorted(_count_by_label_and_rankers(scores, budgets).collect()),
        lambda cell: cell[0],
    ):
        _, labels, *selection_masks, counts = np.array(list(cells), np.int64).T
        rng = np.random.default_rng(budget)
        resamples = rng.multinomial(sum(counts), counts / sum(counts), n_resamples)
        for ranker, metric, values in _iter_resample_metrics(
            np.vstack([counts, resamples]), labels, selection_masks
        ):
            row = {"alert_budget": budget, "ranker": ranker, "metric": metric}
            if np.isfinite(values[0]):
                low, high = np.nanquantile(values[1:], quantiles, method="inverted_cdf")
                row |= {"estimate": values[0], "low": low, "high": high}
            rows.append(row)
    return create_small_dataframe(scores.sparkSession, rows, _SCHEMA)


def _count_by_label_and_rankers(scores: DataFrame, budgets: Iterable[int]) -> DataFrame:
    """Count accounts by label and by which rankers select them, in at most 16 rows per budget."""
    budgets_expr = f"cast(array({', '.join(map(bigint, budgets))}) as array<bigint>)"
    min_budget_expr = f"array_min(filter({budgets_expr}, budget -> place <= budget))"
    accounts = aggregate(
        rank_accounts_by_ranker(scores),
        ["account_key", "is_laundering_account"],
        *(
            f"min(if(ranker = '{ranker}', {min_budget_expr}, null)) as {ranker}"
            for ranker in ORDERED_RANKERS
        ),
    )
    account_counts = aggregate(accounts, accounts.columns[1:], "count(*) as n")
    selection_exprs = (f"({ranker} <= budget) is true" for ranker in ORDERED_RANKERS)
    contingency_table = aggregate(
        account_counts.selectExpr("*", f"explode({budgets_expr}) as budget"),
        ["budget", "is_laundering_account is true", *selection_exprs],
        "sum(n) as n",
    )
    enough_accounts_expr = "sum(n) over (partition by budget) >= budget as enough"
    return (
        contingency_table.selectExpr("*", enough_accounts_expr)
        .where("enough")
        .drop("enough")
    )


def _iter_resample_metrics(
    counts: np.ndarray, labels: np.ndarray, selection_masks: list[np.ndarray]
) -> Iterator[tuple[str, str, np.ndarray]]:
    """Yield each ranker's metrics for every row of ``counts``, with NaN on division by zero."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.where(denominator == 0, np.nan, denominator)

    n_pos = counts @ labels
    true_positives = [
        (counts @ (labels * mask)).astype(float) for mask in selection_masks
    ]
    for ranker, mask, tp in zip(ORDERED_RANKERS, selection_masks, true_positives):
        precision = safe_divide(tp, counts @ mask)
        yield ranker, "precision", precision
        yield ranker, "recall", safe_divide(tp, n_pos)
        yield ranker, "lift_over_base_rate", safe_divide(
            precision, n_pos / counts.sum(axis=1)
        )
        if ranker != "model":
            yield ranker, "model_lead", true_positives[
                ORDERED_RANKERS.index("model")
            ] - tp
