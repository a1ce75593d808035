"""Remove word spans duplicated from earlier documents using relative Lempel-Ziv parsing.

Each document is split into reference blocks, and all blocks are indexed by their anchors
(:mod:`word_anchors`). A block that shares no anchor with a text cannot contain a long match, so a
text is only factorized (:mod:`relative_lz`) against the earliest block for each of its anchors.

A window absent from that block may still occur in a later one, and is then unmatched in every text
that contains it. Unmatched passages are therefore parsed again against each other, with whole
windows as anchors. Only a hash collision requires a third pass; words are always compared exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.frames import aggregate, hot_join, union
from payrisk.llm.corpus import (
    document_key,
    with_document_key,
    map_rows,
    doc_id_sort_key,
    valid_utf8_text,
    with_group_aggregates,
)
from payrisk.llm.relative_lz import ReferenceIndex
from payrisk.llm.texts import iter_text_chunks
from payrisk.llm.word_anchors import word_runs
from payrisk.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

BLOCK_WORDS = 512

# A piece is a whole document or a fragment of one starting at word ``offset``.
_PIECE_COLUMNS = ("holder", "text_hash", "offset")
_PIECE_SCHEMA = "holder long, text_hash long, offset int"
_BLOCK_TYPE = "struct<holder: long, text_hash: long, offset: int, start: int>"

_TEXTS_PER_SALT = 16
_WORD_PATTERN = re.compile(rb"\S+\s*")
_FLAG_RUN_PATTERN = re.compile(b"\0+|\1+")


def find_duplicate_spans(
    docs: DataFrame, min_words: int = 50, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Find spans covered by ``min_words``-word windows that also occur in a lower ``doc_id``.

    Returns ``doc_id``, ``n_words``, the maximal duplicate ``spans`` (zero-based ``start``,
    exclusive ``end``) and ``kept``, the remaining words joined by single spaces. Words are split on
    ASCII whitespace and compared verbatim. The result is exact and independent of ``block_words``.

    Duplicates within a document or across rows with the same id are retained, and duplicate rows
    each produce an output row. Null ids sort last. Null, empty and short texts have no spans, and
    long texts are not truncated. Other columns are ignored regardless of name, and empty input
    produces empty output.
    """
    with_spans = _with_spans(docs.select("doc_id", "text"), min_words, block_words)
    deduplicated = with_spans.select(
        "row.doc_id", "spans", _extract_remaining_words("data", "spans").alias("cut")
    )
    return deduplicated.select("doc_id", "cut.n_words", "spans", "cut.kept")


def remove_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from each document's ``text``.

    Words are removed with their trailing whitespace; all other formatting is preserved. A document
    is dropped if all its words are removed. Documents without spans (including null and empty
    ones) and all other columns are returned unchanged.
    """
    has_no_spans = F.size("spans") == 0
    remaining_text = _remove_spans(F.when(~has_no_spans, F.col("data")), "spans")
    deduplicated = _with_spans(docs, min_words, BLOCK_WORDS).select(
        "row",
        F.explode(
            F.when(has_no_spans, F.array("row.text")).otherwise(
                F.array_compact(F.array(remaining_text))
            )
        ).alias("text"),
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_spans(docs: DataFrame, window: int, block_words: int) -> DataFrame:
    if window < 1 or block_words < 1:
        raise ValueError("min_words and block_words must be at least 1")
    spans = materialize_with_cleanup(
        docs.sparkSession, "spans", partial(_compute_spans, docs, window, block_words)
    )
    joined = _shuffle_hash_join(
        with_document_key(docs).select("row", *_document_key_columns()),
        spans,
        _PIECE_COLUMNS[:2],
        "left",
    )
    return joined.selectExpr(
        "row",
        "binary(make_valid_utf8(coalesce(row.text, ''))) as data",
        "coalesce(spans, array()) as spans",
    )


def _shuffle_hash_join(
    texts: DataFrame, annotations_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a shuffle hash join: annotations grow with the corpus, and this avoids sorting texts."""
    return hot_join(texts, annotations_df.hint("shuffle_hash"), on, how)


def _document_key_columns() -> tuple[Column, Column]:
    return doc_id_sort_key("key.doc_id").alias("holder"), F.col("key.text_hash")


def _compute_spans(docs: DataFrame, window: int, block_words: int) -> DataFrame:
    """Compute the merged duplicate ``spans`` per document, omitting documents that have none."""
    pieces = docs.select(document_key(), valid_utf8_text()).select(
        *_document_key_columns(), F.lit(0).alias("offset"), F.col("text").cast("binary")
    )
    match_dfs = []
    for attempt in count():
        links = _link_parts_to_blocks(
            _build_anchor_index(pieces, window, block_words, attempt), block_words
        )
        parsed, metrics = materialize_with_metrics(
            _parse_passages(
                _extract_passages(pieces, links, window, block_words), window
            ),
            "parsed",
            n_missed="count(text)",
        )
        match_dfs.append(parsed.where("text is null"))
        if not metrics["n_missed"]:
            break
        pieces = parsed.where("text is not null").drop("end")

    bounds = aggregate(
        union(match_dfs),
        _PIECE_COLUMNS[:2],
        "sort_array(collect_set(struct(offset, end)).offset) as starts",
        "sort_array(collect_set(struct(offset, end)).end) as ends",
    )
    starts_expr = "filter(starts, (start, i) -> i = 0 or start > ends[i - 1])"
    ends_expr = "filter(ends, (end, i) -> i = size(ends) - 1 or starts[i + 1] > end)"
    spans_expr = f"zip_with({starts_expr}, {ends_expr}, (a, b) -> named_struct('start', a, 'end', b))"
    return bounds.selectExpr(*_PIECE_COLUMNS[:2], f"{spans_expr} as spans")


def _build_anchor_index(
    pieces: DataFrame, window: int, block_words: int, attempt: int
) -> DataFrame:
    """Index each piece's runs of windows, from ``start`` up to ``end``, that share an ``anchor``."""

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                runs = word_runs(texts, window, block_words, attempt)
                columns = {
                    name: batch[name][rows].take(runs.row) for name in _PIECE_COLUMNS
                }
                bounds = {"start": runs.start, "end": runs.start + runs.count}
                yield pa.record_batch(
                    columns | bounds | {"anchor": runs.anchor.view(np.int64)}
                )

    runs = pieces.mapInArrow(
        index_batches, f"{_PIECE_SCHEMA}, start int, end int, anchor long"
    )
    return materialize(runs, "runs")


def _link_parts_to_blocks(runs: DataFrame, block_words: int) -> DataFrame:
    """Assign the ``parts`` of each piece to a reference ``block`` and a ``salt``.

    To limit skew, a block is replicated with one salt for every few texts that reference it.
    """
    position_columns = "holder, offset, start"
    shared_runs = with_group_aggregates(
        runs, "anchor", position_columns, [], having="min(holder) < max(holder)"
    )
    source_block_expr = f"struct({', '.join(_PIECE_COLUMNS)}, start - start % {block_words} as start) as own"
    shared_runs = materialize(shared_runs, "shared-runs").selectExpr(
        "*", source_block_expr
    )
    links = aggregate(
        with_group_aggregates(
            shared_runs, "anchor", position_columns, ["min(own) as block"]
        ),
        ["own", "block"],
        "collect_set(struct(start, end)) as parts",
    )
    links_with_counts = with_group_aggregates(
        materialize(links, "links"), "block", "own", ["count(*) as n"]
    )
    salt_expr = f"pmod(xxhash64(own), ceil(n / {_TEXTS_PER_SALT})) as salt"
    return materialize(
        links_with_counts.selectExpr("own", "block", "parts", salt_expr), "salted-links"
    )


def _extract_passages(
    pieces: DataFrame, links: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Extract the text of every block replica and every part in one pass over the pieces."""
    block_range_expr = (
        f"struct(block.start as start, block.start + {block_words} as end)"
    )
    blocks = links.select("block", "salt").distinct()
    requests = union(
        [
            links.selectExpr("*", "true as is_part"),
            blocks.selectExpr(
                "*",
                "block as own",
                f"array({block_range_expr}) as parts",
                "false as is_part",
            ),
        ]
    )
    requests_by_piece = aggregate(
        requests,
        [f"own.{name} as {name}" for name in _PIECE_COLUMNS],
        "collect_list(struct(block, salt, is_part, parts)) as wanted",
    )
    return map_rows(
        _shuffle_hash_join(
            pieces, materialize(requests_by_piece, "wanted"), _PIECE_COLUMNS
        ).select(*_PIECE_COLUMNS, "text", "wanted"),
        partial(_slice_pieces, window=window),
        f"block {_BLOCK_TYPE}, salt long, is_part boolean, {_PIECE_SCHEMA}, text binary",
    )


def _slice_pieces(pieces: Iterable[tuple], window: int) -> Iterator[tuple]:
    """Yield the requested passages of each piece, skipping consecutive duplicate rows."""
    previous_key = None
    for *piece_key, text, requests in pieces:
        if piece_key == previous_key:
            continue
        (doc_sort_key, text_hash, offset), previous_key, words = (
            piece_key,
            piece_key,
            text.split(),
        )
        for block, salt, is_part, parts in map(dict.values, requests):
            for start, end in _merge_adjacent_runs(parts):
                passage = b" ".join(words[start : end + window - 1])
                yield block, salt, is_part, doc_sort_key, text_hash, offset + start, passage


def _merge_adjacent_runs(parts: list[dict[str, int]]) -> Iterator[tuple[int, int]]:
    """Merge contiguous runs of windows into ``(start, end)`` ranges."""
    starts, ends = ({part[bound] for part in parts} for bound in ("start", "end"))
    return zip(sorted(starts - ends), sorted(ends - starts))


def _parse_passages(passages: DataFrame, window: int) -> DataFrame:
    """Return duplicate and unmatched spans (``offset`` to ``end``); only the latter have ``text``.

    Each block is sorted directly before its parts, so a task holds one index at a time.
    """

    def parse(rows: Iterable[tuple]) -> Iterator[tuple]:
        for is_part, doc_sort_key, text_hash, offset, text in rows:
            words = text.split()
            if not is_part:
                reference = ReferenceIndex(words)
                reference_sort_key = doc_sort_key
                continue
            match_flags = reference.held_windows(words, window)
            for flag_run in _FLAG_RUN_PATTERN.finditer(match_flags):
                start = flag_run.start()
                end = flag_run.end() + window - 1
                if not match_flags[start] or reference_sort_key < doc_sort_key:
                    unmatched_text = (
                        None if match_flags[start] else b" ".join(words[start:end])
                    )
                    yield doc_sort_key, text_hash, offset + start, offset + end, unmatched_text

    partition_key = F.xxhash64("block", "salt")
    sorted_passages = passages.repartition(partition_key).sortWithinPartitions(
        partition_key, "block", "salt", "is_part"
    )
    schema = f"{_PIECE_SCHEMA}, end int, text binary"
    return map_rows(
        sorted_passages.select("is_part", *_PIECE_COLUMNS, "text"), parse, schema
    )


def _words_outside_spans(
    words: list[bytes], spans: list[dict[str, int]]
) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return [word for start, end in zip(starts, ends) for word in words[start:end]]


def _extract_remaining_words(data: Column | str, spans: Column | str) -> Column:
    @F.arrow_udf("n_words long, kept string")
    def extract_words_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        word_counts, remaining_texts = [], []
        for text, spans in zip(texts, span_lists.to_pylist()):
            words = text.as_py().split()
            word_counts.append(len(words))
            remaining_texts.append(
                b" ".join(_words_outside_spans(words, spans) if spans else words)
            )
        columns = pa.array(word_counts, pa.int64()), pa.array(
            remaining_texts, pa.string()
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "kept"])

    return extract_words_udf(data, spans)


def _remove_spans(data: Column | str, spans: Column | str) -> Column:
    """Remove the spans from the text, preserving its formatting; return null if no words remain."""

    def remove_from_text(
        text: bytes | None, spans: list[dict[str, int]]
    ) -> bytes | None:
        remaining_words = _words_outside_spans(
            _WORD_PATTERN.findall(text or b""), spans
        )
        return (
            text[: -len(text.lstrip())] + b"".join(remaining_words)
            if remaining_words
            else None
        )

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), span_lists.to_pylist()),
            pa.string(),
        )

    return remove_spans_udf(data, spans)
