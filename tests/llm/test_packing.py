"""Tests that sequence packing preserves the tokenizer's token IDs and needs little padding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payrisk.llm import queries
from payrisk.llm.bin_slack import PackingPool
from payrisk.llm.packing import (
    pack_documents,
    build_padded_sequences,
    resolve_tokenizer_path,
)
from payrisk.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sample,
    with_conflicting_columns,
)

# Synthetic fragments whose boundaries could make a fast path diverge from the tokenizer.
FRAGMENTS = [*"aZéÀßÿµª1.,!'-<| \n\x0b\x1c\x85 ́̌JΣİ😀", "'s", "word", "<|endoftext|>"]


@cache
def loaded(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def ids_of(text, name=queries.TOKENIZER):
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def assemble_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, size = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert (
            offsets == [piece.offset for piece in sequence_pieces] and size <= capacity
        )
    return sequences


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join), min_size=1)
)
def test_cached_word_encoding_matches_tokenizer(name, texts):
    encoded = loaded(name)[1].encode(pa.array(texts))
    assert encoded.to_pylist() == [ids_of(text, name) for text in texts]


def test_latin_character_encoding_matches_tokenizer():
    texts = [f"{letter} a{letter}{letter}b," for letter in map(chr, range(0x250))]
    assert loaded(queries.TOKENIZER)[1].encode(pa.array(texts)).to_pylist() == [
        *map(ids_of, texts)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 64))
def test_best_fill_selects_optimal_subset(lengths, capacity):
    pool = PackingPool()
    for length in lengths:
        pool.add(length, None)
    selected = pool.best_fill(capacity)
    subset_sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_sequence_ids_are_unique_across_coalesced_partitions(spark):
    docs = spark.range(0, 6, 1, 3).selectExpr(
        "id as doc_id", "repeat('word ', 20) as text"
    )
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER), 1, capacity=64
    )
    assert len(assemble_sequences(packed_df.coalesce(1).collect(), 64)) == 3


def test_edge_case_tokens_are_packed_once_into_padded_sequences(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER), 1, capacity=64, pool_windows=2
    )
    pieces = packed_df.collect()

    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in (
            (doc_id, [*ids_of(text), 1]) for doc_id, text in EDGE_CASE_ROWS
        )
        for position, token in enumerate(ids)
    )
    sequences = assemble_sequences(pieces, 64)
    for row in build_padded_sequences(packed_df, pad_id=7, capacity=64).collect():
        sequence_pieces = sequences.pop(row.sequence_id)
        assert row.ids == b"".join(
            piece.ids for piece in sequence_pieces
        ) + b"\7\0\0\0" * (64 - row.n_tokens)
        assert row.piece_offsets == [piece.offset for piece in sequence_pieces]
    assert not sequences


@pytest.mark.parametrize(("max_slack", "n_sequences"), [(0, 11), (20, 20)])
def test_max_slack_controls_document_splitting(spark, max_slack, n_sequences):
    docs = make_documents(spark, [(n, "a " * 10) for n in range(20)]).coalesce(1)
    pieces = pack_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER), 1, 20, max_slack
    ).collect()
    assert len(assemble_sequences(pieces, 20)) == n_sequences


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents(spark, []), resolve_tokenizer_path(queries.TOKENIZER), 1
    ).isEmpty()


def test_job_padding_is_below_one_percent(spark, small_data):
    ids = {
        doc_id: np.array([*ids_of(text), 1], "<u4")
        for doc_id, text in sample(small_data)
    }
    pieces = queries.packed_pieces(spark, small_data).collect()
    n_tokens = sum(map(len, ids.values()))

    assert sum(piece.length for piece in pieces) == n_tokens
    assert n_tokens > 0.99 * 2048 * len(assemble_sequences(pieces, 2048))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
