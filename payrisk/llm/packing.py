"""Pack tokenized documents into fixed-length training sequences using minimum bin slack.

Each task packs its own documents from a bounded pool, so no shuffle is needed: a pool of a few
thousand lengths already contains an exact fit for nearly every context window.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.bin_slack import PackingPool
from payrisk.llm.corpus import valid_utf8_text
from payrisk.llm.texts import iter_text_chunks
from payrisk.llm.tokenizing import Encoder

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_ENCODE_CHUNK_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the tokenizers' folder, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    max_slack: int = 16,
    pool_windows: int = 2048,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` (unique but not consecutive), its ``offset`` in that
    sequence, and its ``ids`` as little-endian uint32 values. A document is split at multiples of
    ``capacity``, and otherwise only to fill a window whose best fit leaves more than ``max_slack``
    positions empty. Each task buffers ``pool_windows`` windows' worth of tokens. The tokenizer is
    broadcast, so executors do not need the file.

    Null or empty text produces only the EOS token. Duplicate rows and rows with a null id are all
    packed. Pieces of equal length are taken in a fixed order, so packing is deterministic for a
    given partition. Row order after a shuffle is not: materialize shuffled input first, or
    materialize the pieces before shuffling them.
    Other columns are ignored regardless of their names, and empty input gives empty output.
    """
    if capacity < 1 or pool_windows < 1 or max_slack < 0:
        raise ValueError(
            "capacity and pool_windows must be positive, and max_slack not negative"
        )
    tokenizer_config = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            filter(len, batches), lambda batch: batch["split"][0].as_py()
        ):
            documents = _tokenize_batches(
                partition_batches, Encoder(tokenizer_config.value), eos_id
            )
            windows = _pack_windows(
                documents, capacity, max_slack, pool_windows * capacity
            )
            indexed_windows = enumerate(windows, partition_id << 32)
            while window_batch := list(islice(indexed_windows, _SEQUENCES_PER_BATCH)):
                yield _to_record_batch(window_batch)

    schema = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    # Number sequences by input partition, not by task: a later coalesce gives one task several.
    texts = docs.select(
        "doc_id", valid_utf8_text(), F.spark_partition_id().alias("split")
    )
    return texts.mapInArrow(pack_batches, schema)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with piece offsets and encoded ``ids`` padded to ``capacity``."""
    piece = F.struct("offset", F.col("ids").cast("string").alias("ids"))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.array_join("pieces.ids", "").cast("binary")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_id], "<u4")
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], _ENCODE_CHUNK_BYTES):
            encoded = encoder.encode(texts)
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_pylist()
            for doc_id, start, end in zip(
                batch["doc_id"][rows].to_pylist(), offsets, offsets[1:]
            ):
                yield Piece(
                    doc_id, end - start + 1, 0, np.concatenate([ids[start:end], eos])
                )


def _pack_windows(
    documents: Iterable[Piece], capacity: int, max_slack: int, max_pool_tokens: int
) -> Iterator[list[Piece]]:
    pool: PackingPool[Piece] = PackingPool()
    for piece in documents:
        while len(piece.ids) >= capacity:
            full_piece, piece = piece.split(capacity)
            yield [full_piece]
        if len(piece.ids):
            pool.add(len(piece.ids), piece._replace(ids=piece.ids.copy()))
        while pool.total > max_pool_tokens:
            yield _fill_window(pool, capacity, max_slack)
    while pool.total:
        yield _fill_window(pool, capacity, max_slack)


def _fill_window(
    pool: PackingPool[Piece], capacity: int, max_slack: int
) -> list[Piece]:
    """Fill a window with the longest piece, which is hardest to place, then add the best fit."""
    window = [pool.take_longest()]
    window += map(pool.take, pool.best_fill(capacity - len(window[0].ids)).elements())
    slack = capacity - sum(len(piece.ids) for piece in window)
    if slack > max_slack and pool.total:
        filler, remainder = pool.take_longest().split(slack)
        window.append(filler)
        pool.add(len(remainder.ids), remainder)
    return window


def _to_record_batch(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    numeric_rows, ids = [], []
    for sequence_id, window in windows:
        lengths = [len(piece.ids) for piece in window]
        for piece, length, offset in zip(
            window, lengths, accumulate(lengths, initial=0)
        ):
            numeric_rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece.ids.tobytes())
    columns = [pa.array(column, pa.int64()) for column in zip(*numeric_rows)]
    return pa.record_batch(
        [*columns, pa.array(ids, pa.binary())], [*_NUMERIC_COLUMNS, "ids"]
    )
