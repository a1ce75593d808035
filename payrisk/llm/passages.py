"""Partition a corpus into shards that can be indexed independently without losing long matches.

Identical windows have identical anchors, so text whose anchors occur in only one document has no
duplicates elsewhere and needs no index. Every other anchor maps to a shard, identified by the first
corpus segment (``stretch``) that contains it. Adjacent anchors of a duplicated passage map to the
same segment, so the passage stays contiguous and is co-located with its copies. This produces the
repetitive input that keeps a run-length index small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from payrisk.llm.anchors import find_anchored_runs
from payrisk.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from payrisk.llm.corpus import (
    KEY_SCHEMA,
    KEY_TYPE,
    TextBlocks,
    document_key,
    text_or_empty,
)
from payrisk.llm.texts import text_bytes

_STRETCH_WINDOWS = 2048
_PASSAGE_WINDOWS = 2 * _STRETCH_WINDOWS


def find_shared_passages(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Extract passages so that all occurrences of a cross-document window share a ``shard``.

    Each ``passage`` is returned with its document ``key`` and its ``start`` byte offset.
    """
    blocks = TextBlocks(docs.select(document_key(), text_or_empty()), block_bytes)
    n_buckets = blocks.count
    anchors = blocks.apply(
        lambda block: _distinct_anchors(block, window, n_buckets),
        "bucket int, sender int, anchor array<int>, stretch array<short>, shared array<boolean>",
    )
    shards = anchors.groupBy("bucket").applyInArrow(
        _assign_shards, "sender int, anchor array<long>, shard array<long>"
    )
    return blocks.apply_with(
        shards,
        lambda block, anchor_shards: _extract_passages(
            block, anchor_shards, window, n_buckets
        ),
        f"{KEY_SCHEMA}, start int, shard long, passage binary",
    )


def _bucket_anchors(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each anchor as a bucket id and a 32-bit hash within that bucket.

    A collision only causes some text to be indexed unnecessarily.
    """
    return ((anchors >> 32) % np.uint64(n_buckets) << 32 | anchors & 0xFFFFFFFF).view(
        np.int64
    )


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _distinct_anchors(block: pa.Table, window: int, n_buckets: int) -> pa.Table:
    """Return the block's distinct anchors, grouped into one row per bucket.

    Each anchor has its first segment (``stretch``) and a ``shared`` flag indicating whether it
    occurs in multiple rows.
    """
    runs = find_anchored_runs(block["text"], window)
    anchors = _bucket_anchors(runs.anchor, n_buckets)
    order = np.argsort(anchors)
    group_starts = run_offsets(anchors[order])[:-1]
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    anchors = anchors[first]
    segments = lengths_to_offsets(runs.count)[first] // _STRETCH_WINDOWS
    bucket_offsets = run_offsets(anchors >> 32)
    return pa.table(
        {
            "bucket": (anchors[bucket_offsets[:-1]] >> 32).astype(np.int32),
            "sender": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
            "anchor": to_list_array(anchors.astype(np.int32), bucket_offsets),
            "stretch": to_list_array(segments.astype(np.int16), bucket_offsets),
            "shared": to_list_array(runs.row[first] != runs.row[last], bucket_offsets),
        }
    )


def _assign_shards(bucket: pa.Table) -> pa.Table:
    """Assign a shard to each anchor found in multiple documents, with one row per source block."""
    anchor_counts = pc.list_value_length(bucket["anchor"]).to_numpy()
    block_ids = np.repeat(bucket["sender"].to_numpy(), anchor_counts)
    anchors = _flatten_column(bucket, "anchor").view(np.uint32)
    unique_anchors, group_ids, n_blocks = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(
        (n_blocks[group_ids] > 1) | _flatten_column(bucket, "shared")
    )
    block_ids = block_ids[shared_indices]
    anchors = anchors[shared_indices]
    group_ids = group_ids[shared_indices]

    segments = (
        block_ids.astype(np.int64) << 16
        | _flatten_column(bucket, "stretch").view(np.uint16)[shared_indices]
    )
    shards = np.full(len(unique_anchors), np.iinfo(np.int64).max)
    np.minimum.at(shards, group_ids, segments)
    block_offsets = run_offsets(block_ids)
    return pa.table(
        {
            "sender": block_ids[block_offsets[:-1]],
            "anchor": to_list_array(
                np.int64(bucket["bucket"][0].as_py() << 32) | anchors, block_offsets
            ),
            "shard": to_list_array(shards[group_ids], block_offsets),
        }
    )


def _extract_passages(
    block: pa.Table, anchor_shards: pa.Table, window: int, n_buckets: int
) -> pa.Table:
    """Merge adjacent windows assigned to the same shard and extract their bytes."""
    runs = find_anchored_runs(block["text"], window)
    anchor_indices = pc.index_in(
        _bucket_anchors(runs.anchor, n_buckets),
        pa.array(_flatten_column(anchor_shards, "anchor")),
    )
    shared_indices = np.flatnonzero(
        anchor_indices.is_valid().to_numpy(zero_copy_only=False)
    )
    shard = _flatten_column(anchor_shards, "shard")[
        anchor_indices.drop_null().to_numpy()
    ]
    row = runs.row[shared_indices]
    start = runs.start[shared_indices]
    end = start + runs.count[shared_indices] + window - 1

    group_offsets = run_offsets(
        row, shard, shared_indices - np.arange(len(shared_indices))
    )
    group_starts = np.repeat(group_offsets[:-1], np.diff(group_offsets))
    passage_offsets = run_offsets(
        group_starts, (start - start[group_starts]) // _PASSAGE_WINDOWS
    )
    first = passage_offsets[:-1]
    last = passage_offsets[1:] - 1

    data, text_offsets = text_bytes(block["text"].combine_chunks())
    doc_starts = text_offsets[row[first]]
    byte_ranges = zip(
        (doc_starts + start[first]).tolist(), (doc_starts + end[last]).tolist()
    )
    return pa.table(
        {
            "key": block["key"].take(row[first]).cast(KEY_TYPE),
            "start": start[first],
            "shard": shard[first],
            "passage": pa.array(
                [data[low:high].tobytes() for low, high in byte_ranges], pa.binary()
            ),
        }
    )
