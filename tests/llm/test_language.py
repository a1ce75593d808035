"""Test language identification against a reference decoder and for accuracy on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from payrisk.llm import queries
from payrisk.llm.arrays import GOLDEN_RATIO_64
from payrisk.llm.language import (
    generate_codewords,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_multiset,
    make_documents,
    generate_text,
    expected_passthrough_rows,
    with_conflicting_columns,
)


def fit_model(spark, examples):
    train_df = make_documents(
        spark, [(0, text) for _, text in examples], lang=[x for x, _ in examples]
    )
    return fit_language_model(with_conflicting_columns(train_df))


def predicted(model, texts):
    return model.decode(pa.array(texts)).field("lang_pred").to_pylist()


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (language, generate_text(n, 50, language))
        for language in SYLLABLES
        for n in range(20)
    ]
    return fit_model(
        spark,
        [*examples, (None, generate_text(1, 9)), ("aa", None), ("digits", "123 456")],
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 17)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(
    n_languages, distance
):
    codes = generate_codewords(n_languages)
    hamming_distances = (codes[:, None] != codes[None]).sum(axis=2)
    assert hamming_distances[np.triu_indices(n_languages, 1)].min() >= distance
    assert (np.abs(codes.sum(axis=0)) < n_languages).all()


def test_identifies_twelve_languages_despite_five_inverted_classifiers(spark):
    def make_text(language, seed):
        syllable_rng = random.Random(language)
        syllables = [
            "".join(syllable_rng.choices("abcdefghiklmnoprstu", k=3)) for _ in range(15)
        ]
        word_rng = random.Random(seed)
        return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(20))

    languages = [f"l{n:02}" for n in range(12)]
    base_model = fit_model(
        spark,
        [(lang, make_text(lang, seed)) for lang in languages for seed in range(10)],
    )
    signs = np.where(np.arange(base_model.codes.shape[1]) < 5, -1, 1)
    for variant in (
        base_model,
        replace(base_model, weights=base_model.weights * signs),
    ):
        assert (
            predicted(variant, [make_text(lang, 99) for lang in languages]) == languages
        )


def test_handles_edge_case_rows(spark, model):
    rows = [row for row in EDGE_CASE_ROWS if row[0] not in (4, 8)] + [
        (20, generate_text(99, 9, "cc").upper())
    ]
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    predictions_df = identify_language(docs_df, model).selectExpr(
        "* except (score)", "round(score, 1)"
    )

    assert model.languages == tuple(SYLLABLES)
    assert collect_multiset(predictions_df) == Counter(
        (
            (row[0], "cc" if row[0] == 20 else "aa", False, 1)
            if row in rows_with_letters
            else (row[0], "und", True, 0)
        )
        for row in rows
    )
    assert collect_multiset(
        filter_by_language(docs_df, model)
    ) == expected_passthrough_rows(rows_with_letters)
    assert collect_multiset(
        filter_by_language(docs_df, model, ["cc"])
    ) == expected_passthrough_rows(rows[-1:])


def reference_decode(model, text):
    """Return the language, its probability and an ambiguity flag, scoring codewords bit by bit."""
    if not any(map(str.isalpha, text or "")):
        return "und", 0, True
    data = b" ".join(
        [b"", *re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()), b""]
    )
    ngrams = [
        data[pos : pos + n] for n in (2, 3, 5) for pos in range(len(data) - n + 1)
    ]
    features = [
        int.from_bytes(ngram, "little") * int(GOLDEN_RATIO_64) % 2**64 >> 47
        for ngram in ngrams
    ]
    margins = model.weights[features].sum(axis=0, dtype=float) / (len(ngrams) + 8)
    likelihoods = [
        math.prod(
            (1 + math.exp(-4 * m * bit)) ** -w
            for m, bit, w in zip(margins, code, bit_weights)
        )
        for code, bit_weights in zip(model.codes, model.trust)
    ]
    second_prob, best_prob = (
        value / sum(likelihoods) for value in sorted(likelihoods)[-2:]
    )
    return (
        model.languages[likelihoods.index(max(likelihoods))],
        best_prob,
        best_prob - second_prob < 0.2,
    )


def test_edge_cases_and_mixed_languages_match_reference(spark, model):
    texts = [text for _, text in EDGE_CASE_ROWS]
    texts += [
        f"{generate_text(n, 12, 'aa')} {generate_text(n, n, x)}"
        for n in range(20)
        for x in SYLLABLES
    ]
    predictions = sorted(
        identify_language(make_documents(spark, enumerate(texts)), model).collect()
    )
    for row, text in zip(predictions, texts, strict=True):
        assert row[1:] == pytest.approx(reference_decode(model, text), abs=1e-4)


def test_tie_is_broken_alphabetically_and_flagged_ambiguous(spark):
    tied_model = fit_model(
        spark, [("zz", generate_text(1, 50)), ("mm", generate_text(1, 50))]
    )
    predictions_df = identify_language(
        make_documents(spark, [(1, generate_text(2, 50))]), tied_model
    )
    assert predictions_df.collect() == [(1, "mm", 0.5, True)]


def test_balanced_mixture_and_unknown_script_are_ambiguous(model):
    mixtures = [
        f"{generate_text(7, 300, 'aa')} {generate_text(7, n, 'bb')}"
        for n in range(0, 900, 5)
    ]
    margins = (
        model.decode(pa.array([*mixtures, "漢字かな交じり文"]))
        .field("lead")
        .to_pylist()
    )
    assert (
        margins[0] > 0.9 < margins[-2] and min(margins[:-1]) < 0.2 and margins[-1] < 0.2
    )


def test_batch_predictions_match_individual_predictions(model):
    texts = ["ka", "", "да", "ber ka"]
    individual_predictions = [
        model.decode(pa.array([text])).to_pylist()[0] for text in texts
    ]
    assert model.decode(pa.array(texts)).to_pylist() == individual_predictions


def test_handles_empty_and_single_language_training_data(spark):
    empty_model = fit_model(spark, [])
    assert predicted(empty_model, ["word", ""]) == ["und", "und"]
    assert predicted(fit_model(spark, [("aa", "word")]), ["other", ""]) == ["aa", "und"]
    assert identify_language(make_documents(spark, []), empty_model).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    predictions_df = queries.document_languages(spark, medium_data)
    rows = predictions_df.join(
        queries.read_table(spark, medium_data, "documents"), "doc_id"
    ).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
