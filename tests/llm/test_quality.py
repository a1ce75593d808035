"""Tests for the quality classifier's components and its accuracy on held-out documents."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from payrisk.functions.frames import create_small_dataframe
from payrisk.llm import queries
from payrisk.llm.arrays import matrix_to_list_array
from payrisk.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality,
    isotonic_fit,
    score_quality,
)
from payrisk.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Odd IDs are clean prose; even IDs are deliberately corrupted prose.
EXAMPLES = [
    (n, generate_text(n, n - 80).replace(" ", " " if n % 2 else "$$$ "))
    for n in range(100, 160)
]


def make_labels(spark, rows):
    records = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in rows]
    return with_conflicting_columns(
        create_small_dataframe(spark, records, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def statistics(spark):
    return compute_document_statistics(
        with_conflicting_columns(make_documents(spark, [*EXAMPLES, *EDGE_CASE_ROWS]))
    )


def test_text_statistics_match_hand_computed_values():
    empty, row, _ = text_statistics(pa.array(["", "to be\nto be\nOr 1 1", "1 other"]))
    stats = dict(zip(STATISTICS, row))
    assert not empty.any()
    assert (stats["upper_case"], stats["digits"], stats["spaces"]) == (
        1 / 18,
        2 / 18,
        4 / 18,
    )
    assert (stats["repeated_words"], stats["repeated_word_pairs"]) == (3 / 7, 1 / 7)
    assert (stats["stuttered_words"], stats["repeated_lines"]) == (1 / 7, 1 / 3)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1, 2, 4])
    features = FourierFeatures.draw(scales, 20_000, seed=1)(
        matrix_to_list_array(points)
    )[:, :-1]
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_adjacent_violators_are_pooled_by_weight():
    knots, levels = isotonic_fit([(3, 0, 3), (1, 0, 1), (2, 1, 1), (4, 1, 2)])
    assert (knots.tolist(), levels.tolist()) == ([1, 2.75, 4], [0, 0.25, 1])


def test_model_matches_closed_form_ridge_and_scores_edge_case_rows(spark, statistics):
    labels = [(doc_id, doc_id % 2) for doc_id, _ in EXAMPLES]
    ignored_labels = [labels[0], (None, 1), (5, None), (99, 0)]
    model = fit_quality(statistics, make_labels(spark, labels + ignored_labels))
    x = model.features(
        matrix_to_list_array(text_statistics(pa.array([text for _, text in EXAMPLES])))
    )
    expected_weights = np.linalg.solve(
        x.T @ x + 0.1 * np.eye(x.shape[1]), x.T @ [y for _, y in labels]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)

    rows = score_quality(statistics, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EXAMPLES) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(round(scores[doc_id]) == quality for doc_id, quality in labels)
    assert (scores[1], scores[2], scores[3], round(scores[5])) == (0, 0, 0, 1)


def test_scores_match_reference_leave_one_out_isotonic_calibration(spark, statistics):
    labels = [(doc_id, (doc_id + (doc_id % 7 == 0)) % 2) for doc_id, _ in EXAMPLES]
    model = fit_quality(statistics, make_labels(spark, labels), n_features=32)
    x = model.features(
        matrix_to_list_array(text_statistics(pa.array([text for _, text in EXAMPLES])))
    )
    y = np.array([label for _, label in labels])
    indices = np.arange(len(labels))

    def fit_ridge(train):
        return np.linalg.solve(
            x[train].T @ x[train] + 0.1 * np.eye(33), x[train].T @ y[train]
        )

    loo_scores = (
        np.array([x[i] @ fit_ridge(indices != i) for i in indices]).clip(-1, 2).round(3)
    )
    bins = np.unique(loo_scores)

    def mean_label(low, high):
        return y[(low <= loo_scores) & (loo_scores <= high)].mean()

    # Start a new pool where no range ending at the previous bin has a higher mean label
    # than any range starting at the current bin.
    pool_starts = [
        current
        for previous, current in pairwise(bins)
        if max(mean_label(low, previous) for low in bins[bins < current])
        <= min(mean_label(current, high) for high in bins[bins > previous])
    ]
    pools = (
        np.searchsorted(pool_starts, loo_scores, side="right")
        == np.arange(len(pool_starts) + 1)[:, None]
    )
    curve = ([values[pool].mean() for pool in pools] for values in (loo_scores, y))
    expected = np.interp(x @ fit_ridge(indices), *curve)

    scores = {
        row.doc_id: row.score for row in score_quality(statistics, model).collect()
    }
    assert len(set(expected)) > 5
    assert [scores[doc_id] for doc_id, _ in labels] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([(101, 1)], 1), ([(5, 0), (5, 1)], 0.5)]
)
def test_degenerate_labels_produce_constant_score(spark, statistics, given, score):
    scores_df = score_quality(
        statistics, fit_quality(statistics, make_labels(spark, given), n_features=8)
    )
    assert {row.score for row in scores_df.where("doc_id > 3").collect()} == {score}


def test_empty_input_returns_no_rows(spark):
    empty_df = compute_document_statistics(make_documents(spark, []))
    assert score_quality(
        empty_df, fit_quality(empty_df, make_labels(spark, [(1, 1)]))
    ).isEmpty()


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels_df = queries.read_table(spark, medium_data, "labels")
    flipped_label = labels_df.quality.bitwiseXOR(queries.in_fold(5, 0).cast("int"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")

    baseline_df, flipped_df = (
        queries.quality_scores(spark, str(path)) for path in (medium_data, tmp_path)
    )
    rows = baseline_df.join(labels_df, "doc_id").where("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.03
    scores = [
        dict(df.select("doc_id", "score").collect()) for df in (baseline_df, flipped_df)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-5)
