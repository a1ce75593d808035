"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrisk.functions.frames import aggregate, hot_join
from payrisk.llm.texts import CHUNK_BYTES, ROW_BYTES, iter_text_chunks

BLOCK_BYTES = 8 << 20
KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
KEY_TYPE = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])

MAX_DOC_ID = 2**63 - 1

_MODEST_TASKS = 2000
_ROWS_PER_BATCH = 512
_NUM_SALTS = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python tasks to 4 MB, unless a size is already configured.

    Several copies of each batch are held off-heap, and texts are processed in small chunks
    anyway.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 << 20)


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def doc_id_sort_key(id_col: str = "doc_id") -> Column:
    """Return a non-null sort key that orders rows by id, with null ids last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_DOC_ID))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD, for safe decoding."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document ``key`` and nest all input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded chunks of complete texts."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return apply_in_chunks


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_cols: str,
    agg_exprs: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add per-``key`` aggregates to a materialized DataFrame, keeping groups that meet ``having``.

    Equivalent to a window aggregation, but avoids skew from hot keys. Groups are partially
    aggregated before the shuffle, then joined back using a salt hashed from ``salt_cols``. Each
    group's aggregates are replicated only for the salts that occur in that group.
    """
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64({salt_cols}), {_NUM_SALTS})) as _salt"
    )
    salt_mask_expr = "bit_or(shiftleft(1L, _salt)) as _salts"
    explode_salts_expr = f"explode(filter(sequence(0, {_NUM_SALTS - 1}), at -> getbit(_salts, at) = 1)) as _salt"
    groups = aggregate(
        salted, [key], *agg_exprs, salt_mask_expr, f"{having} as _wanted"
    ).where("_wanted")
    salted_groups = groups.selectExpr("* except (_salts, _wanted)", explode_salts_expr)
    return hot_join(salted, salted_groups, [key, "_salt"]).drop("_salt")


def map_rows(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, in order and in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(iter_tuples(batches))
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch_rows), arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(map_partition, schema)


class TextBlocks:
    """Rows with a ``key`` and ``text``, hash-partitioned into ``count`` blocks that fit in memory.

    Each task deduplicates a block's tokens before any further shuffle, and per-token results are
    routed back to that block. A token is therefore shuffled once per block regardless of its
    frequency. The ``block`` id depends only on the row, so it is deterministic across task retries.

    Duplicate rows therefore share a block. If they would overflow it, rows are deduplicated first,
    and ``copies`` records how many input rows each one represents.
    """

    def __init__(self, df: DataFrame, block_bytes: int) -> None:
        row_sizes = df.selectExpr(
            "key", f"bigint(octet_length(text)) + {ROW_BYTES} as size"
        )
        key_sizes = aggregate(
            row_sizes, ["key"], "sum(size) as all", "max(size) as one"
        )
        size_exprs = ("sum(all)", "sum(one)", "max(all - one)")
        total_bytes, deduplicated_bytes, max_duplicate_bytes = (
            n or 1 for n in key_sizes.selectExpr(*size_exprs).first()
        )
        if max_duplicate_bytes > block_bytes // 2:
            df = aggregate(df, df.columns, "count(*) as copies")
            total_bytes = deduplicated_bytes
        else:
            df = df.selectExpr("*", "1L as copies")

        self.spark = df.sparkSession
        min_blocks = min(
            self.spark.sparkContext.defaultParallelism, total_bytes // CHUNK_BYTES
        )
        self.count = max(math.ceil(total_bytes / block_bytes), min_blocks)
        block_id = F.pmod(F.xxhash64("key"), F.lit(self.count)).cast("int")
        self._blocks = self.grouped(df.withColumn("block", block_id), "block")

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the combined rows."""
        return self._blocks.applyInArrow(func, schema)

    def apply_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``other`` on its ``sender`` block id, and apply ``func``."""
        return self._blocks.cogroup(self.grouped(other, "sender")).applyInArrow(
            func, schema
        )

    def grouped(self, df: DataFrame, block_col: str) -> GroupedData:
        """Repartition and group by ``block_col``, with one partition per block where possible.

        The partition count is capped at the larger of ``_MODEST_TASKS`` and
        ``spark.sql.shuffle.partitions``.
        """
        max_partitions = max(
            _MODEST_TASKS, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.repartitionById(min(self.count, max_partitions), block_col).groupBy(
            block_col
        )


def sum_vectors(df: DataFrame, *group_cols: str) -> pa.Table:
    """Sum the equal-length ``vector`` arrays of each group element-wise.

    The result is collected to the driver, so the number of groups must be small.
    """
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("vector")))).alias(
        "vector"
    )
    return (
        df.groupBy(*group_cols)
        .agg(total)
        .toArrow()
        .sort_by([(name, "ascending") for name in group_cols])
    )
