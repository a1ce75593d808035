"""Test benchmark overlap detection against a brute-force sliding-window reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

import corpus_pipeline
from payrisk.llm import queries
from payrisk.llm.decontamination import (
    MAX_RARE_FREQUENCY,
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    generate_text,
    replace_words,
    sample,
    expected_passthrough_rows,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return with_conflicting_columns(
        make_documents(spark, items).withColumnRenamed("doc_id", "item_id")
    )


def test_tolerates_any_three_substitutions_but_not_four(spark):
    item = generate_text("item", 16)
    substitutions = [*combinations(range(16), 3), (2, 6, 9, 13), (0, 1, 2, 3)]
    rows = [
        (n, f"{generate_text(n, n % 4, 'bb')} {replace_words(item, positions)}")
        for n, positions in enumerate(substitutions)
    ]

    overlaps = collect_multiset(
        find_benchmark_overlaps(
            make_documents(spark, rows), make_benchmark(spark, [(1, item)])
        )
    )
    assert {row[0] for row in overlaps} == set(range(len(substitutions) - 2))
    assert overlaps == Counter(plain.find_overlaps(rows, [(1, item)]))


def test_short_items_match_only_within_substitution_limit(spark):
    max_substitutions = {n: 0 if n < 8 else 1 if n < 11 else 2 for n in range(1, 16)}
    items = [
        (n, " ".join(f"item{n}word{pos}" for pos in range(n)))
        for n in max_substitutions
    ]
    variants = [
        (
            len(positions) <= max_substitutions[n],
            f"before {replace_words(text, positions)} after",
        )
        for n, text in items
        for count in range(max_substitutions[n] + 2)
        for positions in combinations(range(n), count)
    ]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(variants)]

    overlaps = collect_multiset(
        find_benchmark_overlaps(
            make_documents(spark, rows), make_benchmark(spark, items)
        )
    )
    assert {row[0] for row in overlaps} == {
        doc_id for doc_id, (should_match, _) in enumerate(variants) if should_match
    }
    assert overlaps == Counter(plain.find_overlaps(rows, items))


def test_pipeline_drops_leaks_of_short_cjk_and_symbol_only_items(spark, tmp_path):
    # The questions are synthetic.
    cjk_item = "一辆汽车每小时行驶六十公里，从甲地到乙地需要三个小时，那么两地之间的距离是多少公里？"
    twelve_word_item = (
        "Which planet of the solar system has the largest number of moons?"
    )
    seven_word_item = "Who wrote the novel Pride and Prejudice?"
    items = list(
        enumerate([seven_word_item, cjk_item, twelve_word_item, "+[->+<]", "東京"])
    )
    leaked_texts = [
        seven_word_item,
        f"请看：{cjk_item}答案如下",
        cjk_item.replace("六", "八"),
        replace_words(twelve_word_item, [5]),
    ]
    leaked_texts += ["run +[->+<] twice", "ここは東京です"]
    clean_texts = [
        "Who wrote the novel Sense and Sensibility?",
        "一辆汽车停在路边。",
        "+[->+<]+",
        "東の京",
    ]
    rows = list(enumerate(leaked_texts + clean_texts))
    docs_df = make_documents(spark, rows)
    benchmark_df = make_benchmark(spark, items)

    assert collect_multiset(find_benchmark_overlaps(docs_df, benchmark_df)) == Counter(
        plain.find_overlaps(rows, items)
    )
    benchmark_df.select("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, docs_df, str(tmp_path))
    assert sorted(clean_df.collect()) == rows[len(leaked_texts) :]
    assert (
        sorted(drop_contaminated(docs_df, benchmark_df, min_words=3).collect())
        == rows[4:]
    )


def test_finds_all_overlaps_for_templated_items(spark):
    short_prefix = generate_text("short", 12, "bb")
    long_prefix = generate_text("long", 15, "bb")
    items = [
        (n, f"{(short_prefix, long_prefix)[n % 2]} own{n} {generate_text(n, 8)}")
        for n in range(2 * MAX_RARE_FREQUENCY + 4)
    ]
    texts = [
        short_prefix,
        long_prefix,
        f"{short_prefix} own2",
        replace_words(long_prefix, [3, 9]),
        replace_words(long_prefix, [3, 9, 11]),
    ]
    rows = [
        *enumerate([*texts, items[4][1], replace_words(items[5][1], [1, 14])]),
        (None, long_prefix),
    ]

    overlaps_df = find_benchmark_overlaps(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert collect_multiset(overlaps_df) == Counter(plain.find_overlaps(rows, items))


def test_common_phrase_does_not_cause_join_explosion(spark):
    def make_rows(tag):
        suffixes = (
            " ".join(f"{tag}{n}x{pos}" for pos in range(7)) for n in range(10_000)
        )
        return list(
            enumerate(f"which of the following is true {suffix}" for suffix in suffixes)
        )

    items = make_rows("item")
    docs_df = make_documents(spark, [*make_rows("doc"), (-1, items[7][1])])
    assert collect_multiset(
        find_benchmark_overlaps(docs_df, make_benchmark(spark, items))
    ) == {(-1, 7, 0, 12, 0): 1}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-13:])
    items = [
        (1, None),
        (2, ""),
        (3, generate_text("tiny", 7)),
        (4, generate_text("short", 9, "bb")),
        (5, suffix),
    ]
    items += [
        (None, generate_text("twice", 40)),
        (6, generate_text("one id", 30)),
        (6, generate_text("one id", 30)),
    ]
    quoted = f"“{items[3][1].upper().replace(' ', ' — ')}”"
    rows = [
        *EDGE_CASE_ROWS,
        (20, items[2][1]),
        (21, quoted),
        (22, replace_words(items[3][1], [8])),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    benchmark_df = make_benchmark(spark, items)
    clean_rows = [row for row in rows if not plain.find_overlaps([row], items)]

    assert len(rows) - len(clean_rows) == 9
    assert collect_multiset(find_benchmark_overlaps(docs_df, benchmark_df)) == Counter(
        plain.find_overlaps(rows, items)
    )
    assert collect_multiset(
        drop_contaminated(docs_df, benchmark_df)
    ) == expected_passthrough_rows(clean_rows)
    flags_df = flag_contamination(docs_df, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert collect_multiset(flags_df) == Counter(
        (row[0], row not in clean_rows) for row in rows
    )


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 20))]
    assert collect_multiset(
        drop_contaminated(make_documents(spark, rows), make_benchmark(spark, []))
    ) == Counter(rows)
    assert flag_contamination(
        make_documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask hits"):
        SpacedSeeds(masks=("111111",))


def test_job_flags_contaminated_documents(spark, small_data):
    rows = sample(small_data)
    contaminated_ids = {
        row[0] for row in plain.find_overlaps(rows, sample(small_data, "benchmark"))
    }
    flags_df = queries.benchmark_contamination(spark, small_data).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids and collect_multiset(flags_df) == Counter(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in rows
    )
