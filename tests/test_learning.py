"""Tests for learned weights, scores and peer groups: holdout accuracy and edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from payrisk.operators import learning
from payrisk.operators.scoring import TOTALS
from payrisk.queries import learning as jobs
from payrisk.signals import FLAG_COLUMNS
from tests.comparison import run_named_query
from tests.deliveries import make_edges, make_payment, values
from tests.jobs import started


@pytest.fixture(scope="module")
def learned(request, spark, medium_data):
    def run_job(job):
        return getattr(jobs, job)(spark, medium_data).toArrow().to_pandas()

    with started(request, "job", run_job) as futures:
        yield futures


@pytest.fixture
def result(learned, job):
    return learned[job].result()


def area_under_curve(scores, labels) -> float:
    ranks = scores.rank()
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("job", ["learned_account_scores"])
def test_learned_account_scores_outperform_weighted_baseline_on_holdout(result):
    labels = result.is_laundering_account
    assert result.probability.between(0, 1).all()
    baseline_auc = area_under_curve(result.risk_score, labels)
    assert area_under_curve(result.probability, labels) > baseline_auc


@pytest.mark.parametrize("job", ["learned_payment_scores"])
def test_learned_payment_scores_meet_min_auc_on_holdout(result, medium_data):
    holdout_pdf = (
        run_named_query("holdout_edges", medium_data)
        .to_pandas()
        .query("window_name == 'test'")
    )
    labelled_pdf = result.dropna(subset="is_laundering")

    assert sorted(result.txn_id) == sorted(holdout_pdf.txn_id)
    assert result.probability.between(0, 1).all()
    assert area_under_curve(labelled_pdf.probability, labelled_pdf.is_laundering) >= 0.8


def test_payment_scores_avoid_label_leakage_and_handle_edge_cases(spark):
    def predict_probabilities(train_df, test_df):
        scored_df = learning.learned_payment_scores(train_df, test_df)
        return [
            probability for _, probability in values(scored_df, "txn_id", "probability")
        ]

    train_df = make_edges(
        spark,
        [make_payment(amount=5), make_payment(amount=5000, is_laundering="1")] * 4,
    )
    edge_cases = [
        make_payment(pay_fmt="never seen"),
        make_payment(pay_cur=None, pay_fmt=None),
        make_payment(amount=-5),
    ]
    test_df = make_edges(spark, edge_cases)
    relabelled_df = make_edges(
        spark, [row | {"is_laundering": "1"} for row in edge_cases]
    )

    probabilities = predict_probabilities(train_df, test_df)
    assert (
        all(0 <= p <= 1 for p in probabilities)
        and predict_probabilities(train_df, relabelled_df) == probabilities
    )
    assert predict_probabilities(train_df.where("is_laundering = 1"), test_df) == [
        1,
        1,
        1,
    ]
    assert predict_probabilities(train_df.limit(0), test_df) == [0, 0, 0]


def test_payment_scores_distinguish_rarest_of_forty_formats(spark):
    train_payments = [
        make_payment(pay_fmt=f"format {format_id}", is_laundering=str(int(n < 2)))
        for format_id in range(38)
        for n in range(40)
    ]
    train_payments += [make_payment(pay_fmt="rare lawful")] * 20
    train_payments += [make_payment(pay_fmt="rare illicit", is_laundering="1")] * 20
    test_payments = [
        make_payment(pay_fmt=name)
        for name in ("rare lawful", "never seen", "rare illicit")
    ]

    scored_df = learning.learned_payment_scores(
        make_edges(spark, train_payments), make_edges(spark, test_payments)
    )
    p_lawful, p_unseen, p_illicit = (
        p for _, p in values(scored_df, "txn_id", "probability")
    )
    assert p_lawful < p_unseen < 0.1 and p_illicit > 0.5


def test_degenerate_features_yield_null_weights_and_shared_peer_groups(spark):
    scores_df = spark.range(6).selectExpr(
        "string(id) as account_key",
        *(f"0 as {column}" for column in (*FLAG_COLUMNS, "risk_score", "n_flag_types")),
        *(f"id % 2 as {total}" for total in TOTALS),
    )
    outcomes_df = scores_df.selectExpr("account_key", "'clear' as outcome")

    assert (
        values(learning.learned_signal_weights(scores_df, outcomes_df), "weight")
        == [None] * 13
    )
    assert values(learning.learned_peer_groups(scores_df), "peer_rank") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert (
        values(
            learning.learned_peer_groups(scores_df.where("usd_in = 1")), "peer_group"
        )
        == [0] * 3
    )
