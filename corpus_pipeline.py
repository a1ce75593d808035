"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last return the ``documents`` schema. The first stage drops null, empty and
letterless texts and the second drops duplicate rows, but every stage accepts such rows, as well as
null ids, extra columns and empty input. See each stage's operator for details.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.corpus import use_small_batches
from payrisk.llm.decontamination import drop_contaminated
from payrisk.llm.language import LanguageModel, fit_language_model, filter_by_language
from payrisk.llm.near_duplicates import drop_near_duplicates
from payrisk.llm.packing import pack_documents, resolve_tokenizer_path
from payrisk.llm.queries import END_ID, TOKENIZER, read_table
from payrisk.llm.repeats import remove_repeats
from payrisk.sources.scratch import IterationCheckpoint, materialize_with_cleanup

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents that are confidently classified as one of the model's languages.

    If ``model`` is not given, one is fitted on the ``lang`` column. Rows are classified by their
    text, even if their ``lang`` is null or wrong. If no languages are known, as with a raw crawl
    and no model, a warning is logged and all rows are kept.
    """
    use_small_batches(spark)
    model = model or fit_language_model(docs)
    if not model.languages:
        log.warning(
            "no document names its language and no model was given; keeping all of them"
        )
        return docs
    return filter_by_language(docs, model)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one lowest-id row per cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in a document with a lower id.

    Documents left empty are dropped, and ``n_chars`` is recomputed.
    """
    use_small_batches(spark)
    return remove_repeats(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item in the ``benchmark`` table, leaving the rest unchanged."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their ids and sequence positions."""
    use_small_batches(spark)
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet in the shared checkpoint directory and deleted
    once the next stage's output has been written.
    """

    def apply_stages() -> DataFrame:
        *filter_stages, final_stage = (stage for _, stage in STAGES)
        docs = read_table(spark, sf_dir, "documents")
        checkpoint = IterationCheckpoint("documents")
        for stage in filter_stages:
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, "pieces", apply_stages)
