"""Input sources for raw payments, accounts and labelled laundering attempts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.frames import repartition_scan, create_small_dataframe
from payrisk.functions.numbering import number_rows
from payrisk.sources import csv_files, schemas, text_files
from payrisk.sources.location import Location

# Input bytes per parsing task: about 25,000 raw rows, enough to justify the task overhead.
PARSING_TASK_BYTES = 1 << 19


class RawInputs(Protocol):
    """Interface for a raw, untyped input dataset."""

    spark: SparkSession

    def payments(self) -> DataFrame:
        """Return raw payments with a unique ``line_no`` and eleven string fields."""

    def for_parsing(self, payments: DataFrame) -> DataFrame:
        """Return :meth:`payments`, or a subset, with enough partitions to parse in parallel."""

    def accounts(self) -> DataFrame:
        """Return raw accounts with a unique ``line_no`` and five string fields."""

    def attempt_lines(self) -> DataFrame:
        """Return each ``line`` of the labelled attempts with a consecutive ``file_line`` number."""

    def signature(self) -> str:
        """Return a fingerprint that changes when the input data changes."""


@dataclass(frozen=True)
class RawFiles:
    """Raw text file inputs. Each name may be a file or a directory of files read in name order.

    The attempts are optional and only needed for evaluation. Quoted fields can span lines only when
    ``multiline`` is enabled. ``line_end`` is either LF, which also handles CRLF, or CR.
    """

    spark: SparkSession
    folder: str
    payments_name: str = "payments.csv"
    accounts_name: str = "accounts.csv"
    attempts_name: str = "attempts.txt"
    multiline: bool = True
    line_end: str = text_files.LF

    def payments(self) -> DataFrame:
        path = f"{self.folder}/{self.payments_name}"
        return csv_files.read_payments_csv(
            self.spark, path, self.multiline, self.line_end
        )

    def for_parsing(self, payments: DataFrame) -> DataFrame:
        """Return ``payments`` unchanged, since text files already have enough input splits."""
        return payments

    def accounts(self) -> DataFrame:
        path = f"{self.folder}/{self.accounts_name}"
        return csv_files.read_accounts_csv(
            self.spark, path, self.multiline, self.line_end
        )

    def attempt_lines(self) -> DataFrame:
        path = f"{self.folder}/{self.attempts_name}"
        if not Location(self.spark, path).exists():
            return create_small_dataframe(
                self.spark, [], "file_line bigint, line string"
            )
        return text_files.read_numbered_lines(self.spark, path, self.line_end)

    def signature(self) -> str:
        """Fingerprint the files and non-default read options, since both affect the records."""
        names = (self.payments_name, self.accounts_name, self.attempts_name)
        option_flags = {
            "single-lines": not self.multiline,
            "cr": self.line_end == text_files.CR,
        }
        options = (name for name, enabled in option_flags.items() if enabled)
        return "-".join([_fingerprint_files(self.spark, self.folder, names), *options])


@dataclass(frozen=True)
class RawTables:
    """Raw inputs already landed as Parquet, with one row per line of the source files."""

    spark: SparkSession
    folder: str

    _SCHEMAS: ClassVar[dict[str, str]] = {
        "raw_payments": schemas.RAW_PAYMENTS_SCHEMA,
        "raw_accounts": schemas.RAW_ACCOUNTS_SCHEMA,
        "attempt_lines": schemas.ATTEMPT_LINES_SCHEMA,
        "case_reviews": schemas.CASE_REVIEWS_SCHEMA,
    }

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name, without transformations."""
        return self.spark.read.schema(self._SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def payments(self) -> DataFrame:
        return self.table("raw_payments")

    def for_parsing(self, payments: DataFrame) -> DataFrame:
        """Repartition for parsing, since a day of compact Parquet may have only a few splits."""
        return repartition_scan(payments, "line_no", PARSING_TASK_BYTES)

    def accounts(self) -> DataFrame:
        return self.table("raw_accounts")

    def attempt_lines(self) -> DataFrame:
        return number_rows(self.table("attempt_lines"), ["line_no"], "file_line").drop(
            "line_no"
        )

    def reviews(self) -> DataFrame:
        """Return analysts' case reviews of accounts."""
        return self.table("case_reviews")

    def signature(self) -> str:
        names = (
            "raw_payments.parquet",
            "raw_accounts.parquet",
            "attempt_lines.parquet",
        )
        return _fingerprint_files(self.spark, self.folder, names)


def _fingerprint_files(spark: SparkSession, folder: str, names: tuple[str, ...]) -> str:
    """Hash every file's path, size and modification time without reading its contents."""
    paths = [
        f"{folder}/{name}"
        for name in names
        if Location(spark, f"{folder}/{name}").exists()
    ]
    if not paths:
        raise FileNotFoundError(f"{folder} holds none of {', '.join(names)}")
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )
