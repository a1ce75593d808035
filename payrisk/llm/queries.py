"""Predefined corpus jobs, each taking a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.decontamination import flag_contamination
from payrisk.llm.duplicate_spans import find_duplicate_spans
from payrisk.llm.language import fit_language_model, identify_language
from payrisk.llm.licenses import scan_licenses
from payrisk.llm.likelihood import score_documents
from payrisk.llm.minhash import MinHash
from payrisk.llm.near_duplicates import find_near_duplicate_groups
from payrisk.llm.packing import pack_documents, resolve_tokenizer_path
from payrisk.llm.quality import compute_document_statistics, fit_quality, score_quality
from payrisk.llm.repeats import find_repeats
from payrisk.llm.search import rank_documents

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_N_REMOVED_EXPR = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) as n_removed"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the stringified ``doc_id`` maps to ``fold``; false for null ids."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences that make up a whole document or appear on their own lines within it."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    held_out = in_fold(5, 0)
    statistics = compute_document_statistics(read_table(spark, data_dir, "documents"))
    model = fit_quality(
        statistics, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_held_out_flag(
        score_quality(statistics, model, threshold=0.3), held_out
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    return _with_held_out_flag(
        identify_language(docs, fit_language_model(docs.where(~held_out))), held_out
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% similarity of four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote a benchmark item, even with a few words replaced."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under count models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    return _with_held_out_flag(score_documents(docs, train=~held_out), held_out)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes found in earlier ones and hash the remaining text."""
    return find_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED_EXPR,
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ words found in earlier ones and hash the remaining text."""
    duplicate_spans = find_duplicate_spans(read_table(spark, data_dir, "documents"))
    return duplicate_spans.selectExpr(
        "doc_id", "n_words", _N_REMOVED_EXPR, "sha2(kept, 256) as kept_sha256"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID
    )
    crc = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
