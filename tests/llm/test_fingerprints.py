"""Test fingerprints against a reference implementation and exact shingle Jaccard similarity."""

from __future__ import annotations

import re
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from payrisk.llm.fingerprints import Fingerprinter, fingerprint_documents
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def estimate_similarities(spark, fingerprinter, pairs):
    docs_df = make_documents(
        spark, enumerate(a for a, _ in pairs), other=[b for _, b in pairs]
    )
    similarity = fingerprinter.similarity(
        *(fingerprinter.fingerprint(F.col(name)) for name in ("text", "other"))
    )
    return np.array(
        [row[1] for row in sorted(docs_df.select("doc_id", similarity).collect())]
    )


@pytest.mark.parametrize("bits", [1, 4])
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, bits):
    sizes = (8, 40, 1500)
    pairs = [
        (
            generate_text(n, size),
            f"{generate_text(n, size * 3 // 4)} {generate_text(n, size // 4, 'bb')}",
        )
        for size in sizes
        for n in range(40)
    ]
    shingle_sets = [(plain.shingles(a, 5), plain.shingles(b, 5)) for a, b in pairs]
    exact_jaccard = np.array([len(a & b) / len(a | b) for a, b in shingle_sets])

    errors = (
        estimate_similarities(spark, Fingerprinter(bits=bits), pairs) - exact_jaccard
    ).reshape(len(sizes), -1)
    assert np.abs(errors.mean(axis=1)).max() < 0.025
    assert errors.std(axis=1).max() < (0.08 if bits == 1 else 0.05)


def reference_fingerprint(text, n_bins, bits):
    def xxhash64(*parts):
        value = 42
        for part in parts:
            data = struct.pack("<i", part) if isinstance(part, int) else part
            value = xxhash.xxh64_intdigest(data, value)
        return value - (value >> 63 << 64)

    def get_bin(value):
        return (value + 2**63) * n_bins >> 64

    words = (text or "").lower().encode().split()
    hashes = (xxhash64(*words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1)))
    min_hashes = {get_bin(value): value for value in sorted(hashes, reverse=True)}
    packed = 0
    for bin_index in range(n_bins):
        probes = [bin_index, *(get_bin(xxhash64(bin_index, -n)) for n in range(1, 13))]
        probes += sorted(
            range(n_bins), key=lambda other_bin: xxhash64(bin_index, other_bin)
        )
        min_hash = next(min_hashes[probe] for probe in probes if probe in min_hashes)
        packed |= (
            xxhash64(struct.pack("<q", min_hash), bin_index) % 2**bits
            << bin_index * bits
        )
    return "".join(
        f"{packed >> offset & 0xFFFFFFFF:08x}" for offset in range(0, n_bins * bits, 32)
    )


@pytest.mark.parametrize(("n_bins", "bits"), [(256, 4), (64, 1)])
def test_fingerprints_match_reference(spark, n_bins, bits):
    rows = list(
        enumerate(
            [
                *(text for _, text in EDGE_CASE_ROWS),
                generate_text(1, 6),
                generate_text(2, 300),
            ]
        )
    )
    result_df = fingerprint_documents(
        make_documents(spark, rows), Fingerprinter(5, n_bins, bits)
    )
    assert sorted(result_df.collect()) == [
        (n, reference_fingerprint(x, n_bins, bits)) for n, x in rows
    ]


def test_similarity_of_equal_unrelated_and_empty_texts(spark):
    text = generate_text(1, 30)
    equal_pairs = [(text, text), (text, f" {text.upper()}\n"), (None, ""), ("", " ")]
    unrelated_pairs = [
        (text, generate_text(2, 30)),
        (None, text),
        *((f"word{n}", "word") for n in range(40)),
    ]
    scores = estimate_similarities(
        spark, Fingerprinter(), equal_pairs + unrelated_pairs
    )
    assert (scores[: len(equal_pairs)] == 1).all()
    assert (
        0 <= scores[len(equal_pairs) :].min()
        and scores[len(equal_pairs) :].max() < 0.07
    )


def test_handles_edge_cases_without_python_udf_or_shuffle(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [*EDGE_CASE_ROWS, (20, long_text[: len(long_text) * 9 // 10])]
    result_df = fingerprint_documents(
        with_conflicting_columns(make_documents(spark, rows))
    )
    fingerprints = [row.fingerprint for row in result_df.collect()]

    assert len(fingerprints) == len(rows) and all(
        re.fullmatch("[0-9a-f]{256}", x) for x in fingerprints
    )
    assert len(set(fingerprints)) == len({plain.shingles(text, 5) for _, text in rows})
    assert not re.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert fingerprint_documents(make_documents(spark, [])).isEmpty()


def test_rejects_invalid_size_parameters():
    for invalid_kwargs in ({"bits": 3}, {"n_bins": 100}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            Fingerprinter(**invalid_kwargs)
