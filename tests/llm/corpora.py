"""Small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.plain import Row

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "sen", "ra", "po", "vi"),
    "bb": ("schü", "ber", "ächt", "ung", "zö", "kräf", "ein", "pf"),
    "cc": ("да", "мир", "но", "ка", "ст", "ве", "лю", "жи"),
}

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "data",
        "spans",
        "block",
        "id",
        "digest",
        "score",
        "first",
        "kept",
        "token",
    ),
    *(
        "count",
        "start",
        "length",
        "statistics",
        "found",
        "seed",
        "position",
        "learned",
        "a.b",
    ),
)


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    words = text.split()
    for pos in positions:
        words[pos] = f"other{tag}x{pos}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (-5, generate_text("negative", 30)),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "x"),
    (5, generate_text("twice", 40)),
    (5, generate_text("twice", 40)),
    (6, generate_text("one id", 40)),
    (6, generate_text("two texts", 40)),
    (7, generate_text("twice", 40).upper()),
    (8, "nul\0 ÄÖ 😀 漢字 no break " * 9),
    (9, "1234 !!"),
    (None, generate_text("one id", 40)),
    (None, None),
    (2**62, generate_text("long", 40_000)),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Row], **extra_columns: list
) -> DataFrame:
    ids, texts = list(zip(*rows)) or ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_arrays = {
        name: pa.array(column, pa.string()) for name, column in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns | extra_arrays)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sample(data_dir: str, table: str = "documents") -> list[Row]:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_multiset(df: DataFrame) -> Counter:
    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.collect()))


def expected_passthrough_rows(rows: Iterable[Row]) -> Counter:
    return Counter((*row, *CONFLICTING_COLUMNS) for row in rows)
