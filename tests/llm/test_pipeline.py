"""End-to-end tests for the five-stage pipeline, using a corpus with one test case per stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payrisk.llm.language import fit_language_model
from payrisk.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)
from tests.llm.test_packing import ids_of

BENCHMARK_TEXT = generate_text("item", 30)


def table(spark, rows, languages):
    docs = make_documents(spark, rows, lang=languages, source=[None] * len(rows))
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_documents(spark, [(1, BENCHMARK_TEXT)]).toDF("item_id", "text")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, folder):
    languages = [*SYLLABLES] * 10
    clean = {n: generate_text(n, 200, language) for n, language in enumerate(languages)}
    dirty = {
        100: "1234 5678",
        101: replace_words(clean[0], [50, 150]),
        102: f"{generate_text('own', 100)}<{clean[3][:500]}>",
        103: f"{generate_text('leaky', 100)} {replace_words(BENCHMARK_TEXT, [9, 19])}",
    }
    docs = table(
        spark, [*clean.items(), *dirty.items()], [*languages, *[None] * len(dirty)]
    )
    docs.write.parquet(f"{folder}/documents.parquet")

    token_counts = Counter()
    for piece in corpus_pipeline.run(spark, folder).collect():
        token_counts[piece.doc_id] += piece.length
    expected_texts = clean | {102: f"{generate_text('own', 100)}<>"}
    assert token_counts == {
        doc_id: len(ids_of(text)) + 1 for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [1, 2, 3, 9, None]),
        ("near_dedup", [5, 7, None]),
        ("suffix_dedup", [None]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, gone):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS, ["aa"] + [None] * (len(EDGE_CASE_ROWS) - 1))
    )
    result_df = materialize(stage(spark, docs, folder), name)

    if name == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts + Counter(gone) == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_unlabeled_corpus_skips_language_filter_with_warning_unless_model_is_provided(
    spark, folder, caplog
):
    unlabeled_df = table(spark, [(1, generate_text(1, 50)), (2, "1234")], [None, None])
    assert (
        corpus_pipeline.keep_known_languages(spark, unlabeled_df, folder).collect()
        == unlabeled_df.collect()
    )
    assert "keeping all" in caplog.text

    model = fit_language_model(
        table(spark, [(0, generate_text(0, 50, x)) for x in SYLLABLES], [*SYLLABLES])
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, unlabeled_df, folder, model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
