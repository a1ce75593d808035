"""Read text files in parallel and number their lines in file order without copying the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.frames import aggregate, hot_join, create_small_dataframe
from payrisk.sources.scratch import materialize_with_metrics

LF, CR = "\n", "\r"

_SPLIT_KEY = ("_file", "_split")
_COUNT_COLUMNS = ("first", "n_lines", "n_before", "n_files", "n_in_file")
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_MAX_BROADCAST_BYTES = 256 << 20


def read_numbered_lines(
    spark: SparkSession, path: str, line_end: str = LF
) -> DataFrame:
    """Read a text file or directory as ``file_line`` and ``line``, including blank lines."""
    lines = with_split_position(scan_lines(spark, path, line_end), "file_line")
    return LineIndexer(lines, "file_line").numbered(lines).select("file_line", "line")


def scan_lines(spark: SparkSession, path: str, line_end: str = LF) -> DataFrame:
    """Read lines delimited by ``line_end``, using input splits that are stable across scans.

    Spark sizes splits by the number of cores currently available. The files are therefore read in a
    cloned session with a pinned minimum partition count, so executor changes do not affect splits.
    """
    if line_end not in (LF, CR):
        raise ValueError(f"line_end must be {LF!r}, which also reads CRLF, or {CR!r}")
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    parallelism = spark.sparkContext.defaultParallelism
    cloned_session.conf.set(
        _MIN_PARTITIONS_KEY, spark.conf.get(_MIN_PARTITIONS_KEY, None) or parallelism
    )
    lines = cloned_session.read.text(path, lineSep=line_end).select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return create_small_dataframe(
        spark, [], "_file string, _split bigint, line string"
    ).union(lines)


def with_split_position(lines: DataFrame, name: str) -> DataFrame:
    """Add an ID that increments within each split to :func:`scan_lines` output, or a subset."""
    return lines.selectExpr("*", f"monotonically_increasing_id() as {name}")


class LineIndexer:
    """Converts split positions in column ``name`` to 1-based line numbers.

    Lines are ordered by file name, then by position in the file. An initial scan counts the lines
    in each split to compute the offsets used by later scans. ``counts`` holds the total ``n_lines``
    and the number of lines matching each of the ``conditions``.
    """

    def __init__(self, lines: DataFrame, name: str, **conditions: str) -> None:
        conditions = {"n_lines": "true", **conditions}
        split_counts = aggregate(
            lines,
            _SPLIT_KEY,
            f"min({name}) as first",
            *(
                f"count_if({condition}) as {alias}"
                for alias, condition in conditions.items()
            ),
        )
        cumulative_window = f"over (order by {', '.join(_SPLIT_KEY)})"
        splits, self.counts = materialize_with_metrics(
            split_counts.selectExpr(
                "*",
                f"sum(n_lines) {cumulative_window} - n_lines as n_before",
                f"count_if(_split = 0) {cumulative_window} as n_files",
                "sum(n_lines) over (partition by _file order by _split) - n_lines as n_in_file",
            ),
            "splits",
            n_bytes="coalesce(sum(octet_length(_file) + 100), 0)",
            **{alias: f"coalesce(sum({alias}), 0)" for alias in conditions},
        )
        splits = splits.select(*_SPLIT_KEY, *_COUNT_COLUMNS)
        can_broadcast = self.counts.pop("n_bytes") <= _MAX_BROADCAST_BYTES
        self._name = name
        self._splits = F.broadcast(splits) if can_broadcast else splits

    def numbered(self, lines: DataFrame) -> DataFrame:
        """Return ``lines`` with global line numbers, ``file_number`` and ``line_in_file``."""
        offset = f"{self._name} - first"
        error_expr = "raise_error(concat(_file, ' changed while it was read'))"
        line_number = f"if({offset} between 0 and n_lines - 1, n_before + {offset} + 1, {error_expr})"
        columns = {
            self._name: F.expr(line_number),
            "file_number": F.col("n_files"),
            "line_in_file": F.expr(f"n_in_file + {offset} + 1"),
        }
        joined = hot_join(lines, self._splits, _SPLIT_KEY, "left")
        return joined.withColumns(columns).drop(*_COUNT_COLUMNS)
