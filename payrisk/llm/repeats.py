"""Deduplicate exact substrings across documents using run-length indexes.

The corpus is split into shards of related passages (:mod:`passages`). Each task indexes the distinct
passages of its shards (:mod:`run_index`), streams their matching statistics, and marks long matches
that lead to a document with a smaller id. The marked spans are then joined back to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.frames import aggregate, hot_join
from payrisk.llm.arrays import to_list_array, concat_ranges, run_offsets
from payrisk.llm.corpus import (
    BLOCK_BYTES,
    bind,
    with_document_key,
    with_group_aggregates,
)
from payrisk.llm.passages import find_shared_passages
from payrisk.llm.run_index import RunLengthIndex
from payrisk.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

SHARD_BYTES = 2 << 20

_DOC_ID_SORT_EXPR = f"coalesce(key.doc_id, {2**63 - 1}L)"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the UTF-8 bytes covered by ``min_bytes``-byte windows that also occur in a lower ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal duplicate ``spans`` (zero-based ``start``, exclusive
    ``end``) and the remaining bytes (``kept``). The result is exact and independent of
    ``block_bytes`` and ``shard_bytes``, which only bound per-task memory.

    Matches never cross document boundaries. Repeats within a document, or among rows with the same
    id, are kept. Null ids sort last. Null, empty and short texts have no spans, and texts of any
    length are searched in full. Other columns are ignored regardless of name, and empty input
    produces an empty result.
    """
    spans = _find_repeated_spans(docs, min_bytes, block_bytes, shard_bytes)
    deduplicated = bind(
        F.col("data"), lambda data: _bytes_outside_spans(data, F.col("spans"))
    )
    return _with_spans(docs.select("doc_id", "text"), spans).select(
        "row.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        deduplicated.cast("binary").alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``.

    Partially covered characters are kept so the text remains valid UTF-8. A document is dropped if
    removing its spans leaves only whitespace. Documents without repeats, including null and empty
    ones, and all other columns are returned unchanged.
    """
    spans = F.col("spans")
    deduplicated = bind(
        F.col("data"),
        lambda data: _bytes_outside_spans(data, _align_to_char_boundaries(data, spans)),
    )
    docs_with_spans = _with_spans(
        docs, _find_repeated_spans(docs, min_bytes, BLOCK_BYTES, SHARD_BYTES)
    )
    output_texts = F.when(F.size(spans) == 0, F.array(F.col("row.text"))).otherwise(
        F.filter(F.array(deduplicated), lambda text: text.rlike(r"\S"))
    )
    retained_docs = docs_with_spans.select("row", F.explode(output_texts).alias("text"))
    return retained_docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    joined = with_document_key(docs).join(spans, "key", "left")
    return joined.selectExpr(
        "row",
        "binary(coalesce(row.text, '')) as data",
        "coalesce(spans, array()) as spans",
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, block_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the ``key`` and ``spans`` of each document that has repeated spans."""
    if window < 1:
        raise ValueError("min_bytes must be at least 1")

    def compute_spans() -> DataFrame:
        passages, metrics = materialize_with_metrics(
            find_shared_passages(docs, window, block_bytes).selectExpr(
                "*", "length(passage) as size", "unhex(sha2(passage, 224)) as digest"
            ),
            "passages",
            size="coalesce(sum(size), 0)",
        )
        passage_spans = _mark_passages(passages, metrics["size"], window, shard_bytes)

        # The spans apply to a passage's earliest document. In later ones, the whole passage is a duplicate.
        intervals = hot_join(
            passages.drop("passage"), passage_spans, ["digest"]
        ).selectExpr(
            "key",
            "start",
            f"inline(if({_DOC_ID_SORT_EXPR} > holder, array(struct(0 as starts, size as ends)),"
            " arrays_zip(starts, ends)))",
        )
        endpoints = aggregate(
            intervals,
            ["key"],
            "sort_array(collect_list(start + starts)) as starts",
            "sort_array(collect_list(start + ends)) as ends",
        )
        return endpoints.select(
            "key", _merge_intervals(F.col("starts"), F.col("ends")).alias("spans")
        )

    return materialize_with_cleanup(docs.sparkSession, "repeated-spans", compute_spans)


def _mark_passages(
    passages: DataFrame, total_bytes: int, window: int, shard_bytes: int
) -> DataFrame:
    """Return each distinct passage's ``digest``, lowest doc id (``holder``) and spans seen in earlier docs.

    Shards larger than ``shard_bytes`` are salted across several indexes. Each index leaves a window
    unmarked in one document, and a second pass compares those few remaining occurrences.
    """
    salted_shards = materialize(
        aggregate(
            passages, ["shard"], f"ceil(sum(size) / {shard_bytes}) as n_salts"
        ).where("n_salts > 1"),
        "salted-shards",
    )
    distinct_passages = aggregate(
        passages, ["shard", "passage"], f"min({_DOC_ID_SORT_EXPR}) as holder"
    )
    n_indexes = 4 * total_bytes // shard_bytes + 1
    bucketed = hot_join(distinct_passages, salted_shards, ["shard"], "left").selectExpr(
        f"pmod(xxhash64(shard, pmod(xxhash64(passage), n_salts)), {n_indexes}) as index",
        "passage",
        "holder",
        "n_salts is not null as salted",
    )
    marked = bucketed.groupBy("index").applyInArrow(
        lambda group: _mark_repeated_windows(group, window),
        "passage binary, holder long, starts array<int>, ends array<int>, unsettled array<int>",
    )
    passage_spans, metrics = materialize_with_metrics(
        marked.withColumn("digest", F.expr("unhex(sha2(passage, 224))")).withColumn(
            "passage", F.expr("if(size(unsettled) > 0, passage, null)")
        ),
        "marks",
        n_unsettled="count(passage)",
    )
    if not metrics["n_unsettled"]:
        return passage_spans.select("digest", "holder", "starts", "ends")

    windows = passage_spans.selectExpr("*", "explode(unsettled) as at").selectExpr(
        "digest", "holder", "at", f"substring(passage, at + 1, {window}) as bytes"
    )
    shared_windows = with_group_aggregates(
        windows,
        "bytes",
        "digest, at",
        ["min(holder) as earliest"],
        "min(holder) < max(holder)",
    )
    duplicate_windows = shared_windows.where("earliest < holder")
    extra_starts = aggregate(
        duplicate_windows, ["digest"], "collect_list(at) as further"
    )
    return passage_spans.join(extra_starts, "digest", "left").selectExpr(
        "digest",
        "holder",
        "starts || coalesce(further, array()) as starts",
        f"ends || transform(coalesce(further, array()), at -> at + {window}) as ends",
    )


def _mark_repeated_windows(passages: pa.Table, window: int) -> pa.Table:
    """Index the passages and mark windows linked to an earlier document by a chain of long matches."""
    index = RunLengthIndex(passages["passage"].combine_chunks())
    roots = np.arange(len(index), dtype=np.int32)
    for positions, match_positions, lengths in index.matching_statistics():
        roots[positions] = np.where(lengths >= window, match_positions, positions)
    active = matched = np.flatnonzero(roots != np.arange(len(index), dtype=np.int32))
    while len(active):
        parents = roots[active]
        roots[active] = roots[parents]
        active = active[roots[active] != parents]

    sizes = np.diff(index.offsets)
    doc_ranks = np.unique(passages["holder"].to_numpy(), return_inverse=True)[1]
    rank_by_position = np.repeat(doc_ranks.astype(np.int32), sizes)
    min_rank = rank_by_position.copy()
    np.minimum.at(min_rank, roots[matched], rank_by_position[matched])
    is_repeated = min_rank[roots] < rank_by_position

    def group_by_passage(positions: np.ndarray) -> pa.ListArray:
        bounds = np.searchsorted(positions, index.offsets)
        relative_positions = positions - np.repeat(index.offsets[:-1], np.diff(bounds))
        return to_list_array(relative_positions.astype(np.int32), bounds)

    bounds = run_offsets(is_repeated)
    is_repeated_run = is_repeated[bounds[:-1]]
    n_salted_windows = pc.if_else(
        passages["salted"], np.maximum(sizes - window, 0), 0
    ).to_numpy()
    salted_windows = concat_ranges(index.offsets[:-1], n_salted_windows)
    return pa.table(
        {
            "passage": passages["passage"],
            "holder": passages["holder"],
            "starts": group_by_passage(bounds[:-1][is_repeated_run]),
            "ends": group_by_passage(bounds[1:][is_repeated_run] + window - 1),
            "unsettled": group_by_passage(salted_windows[~is_repeated[salted_windows]]),
        }
    )


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: start > F.coalesce(F.get(ends, i - 1), F.lit(-1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(merged_starts, merged_ends, _span_struct)


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink each span so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        continuation_range = F.lit(b"\x80"), F.lit(b"\xbf")
        candidates = F.sequence(offset, offset + 3 * step)
        boundaries = F.filter(
            candidates,
            lambda pos: ~F.substring(data, pos + 1, 1).between(*continuation_range),
        )
        return F.coalesce(F.get(boundaries, 0), offset)

    aligned = F.transform(
        spans,
        lambda s: _span_struct(
            find_boundary(s["start"], 1), find_boundary(s["end"], -1)
        ),
    )
    return F.filter(aligned, lambda span: span["start"] < span["end"])


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may not be valid UTF-8.

    Pass ``data`` through :func:`bind`, because each read of a binary column copies it.
    """

    def extract_gaps(bound_spans: Column) -> Column:
        starts = F.array_prepend(bound_spans["end"], 0)
        ends = F.array_append(bound_spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(bind(spans, extract_gaps), "")
