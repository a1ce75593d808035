"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. One binary classifier per bit scores the hashed byte n-grams of a
text, and loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the nearest codeword.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array_to_matrix,
    sliding_uint64,
    mask_prefix_bytes,
    matrix_to_list_array,
    concat_ranges,
    segment_sums,
)
from payrisk.llm.corpus import sum_vectors, make_text_udf, valid_utf8_text
from payrisk.llm.texts import iter_text_chunks, text_bytes, translate_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 3, 5)
_FEATURE_BITS = 17
_SLICE_SIZE = 4096
_SMOOTHING = 0.05
_CHUNK_BYTES = 1 << 17

# Pseudocount of zero-weight n-grams added to each text to shrink its margins toward zero.
_UNCERTAINTY_FACTOR = 8
_STEEPNESS = 4

# ASCII characters other than letters count as spaces.
_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters, stored as matrices with one column per codeword bit.

    ``codes`` and ``trust`` (reliability) have a row per language; ``weights`` has one per feature.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin per text: typically near 1 or -1, 0 with no evidence."""
        weight_sums = np.zeros((len(texts), self.codes.shape[1]))
        ngram_counts = np.full(len(texts), _UNCERTAINTY_FACTOR)
        for features, offsets, counts in _extract_ngram_features(texts):
            weight_sums += segment_sums(self.weights.take(features, axis=0), offsets)
            ngram_counts += counts
        return weight_sums / ngram_counts[:, None]

    def decode(self, texts: pa.Array) -> pa.StructArray:
        """Return the nearest codeword's language, its probability and its lead over the runner-up."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        score, lead = np.zeros((2, len(texts)))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            agreement = self.margins(texts)[has_letters, None, :] * self.codes
            losses = (self.trust * np.logaddexp(0, -_STEEPNESS * agreement)).sum(axis=2)
            odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
            sorted_probs = np.sort(
                np.pad(odds / odds.sum(axis=1, keepdims=True), [(0, 0), (0, 1)])
            )
            predictions[has_letters] = np.array(self.languages, object)[
                losses.argmin(axis=1)
            ]
            score[has_letters], lead[has_letters] = (
                sorted_probs[:, -1],
                sorted_probs[:, -1] - sorted_probs[:, -2],
            )
        columns = [pa.array(predictions, pa.string()), score, lead]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "lead"])


def fit_language_model(
    labelled_docs: DataFrame, reliability_sample_size: int = 2000
) -> LanguageModel:
    """Train on the ``text`` of every row with a non-null ``lang``, including duplicate rows.

    The classifiers are fitted on n-gram counts from all those rows. Each bit's reliability is then
    estimated on about ``reliability_sample_size`` texts per language, sampled by hash. Languages
    whose texts contain no letters are skipped. More than ``MAX_LANGUAGES`` languages raises
    ``ValueError``, which caps the model size at 40 MB.
    """
    training_df = labelled_docs.where("lang is not null").select(
        F.col("lang").cast("string"), valid_utf8_text()
    )
    row_counts = dict(training_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts = training_df.mapInArrow(
        _count_ngrams, "lang string, slice long, vector array<double>"
    )
    total_counts = sum_vectors(partial_counts, "lang", "slice")
    languages = tuple(dict.fromkeys(total_counts["lang"].to_pylist()))
    counts = list_array_to_matrix(
        total_counts["vector"].combine_chunks(), _SLICE_SIZE
    ).reshape(-1, 1 << _FEATURE_BITS)

    codes = generate_codewords(len(languages))
    model = LanguageModel(
        languages, codes, _fit_bit_classifiers(counts, codes), np.ones(codes.shape)
    )
    if len(languages) < 2:
        return model
    row_count_map = F.create_map(
        *(F.lit(value) for entry in row_counts.items() for value in entry)
    )
    sample = training_df.where(
        F.pmod(F.xxhash64("text"), row_count_map[F.col("lang")])
        < reliability_sample_size
    )
    return replace(model, trust=_estimate_reliability(sample, model))


def identify_language(
    docs: DataFrame, model: LanguageModel, min_probability_gap: float = 0.2
) -> DataFrame:
    """Return each document's ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

    A text is ambiguous if the top two languages differ by less than ``min_probability_gap``; ties
    go to the language that sorts first. If the text is null, empty or has no letters, or the model
    has no languages, the result is ``und`` and ambiguous, with score 0. Texts are not truncated.
    Duplicate rows and rows with a null id each produce an output row.
    Other columns are ignored regardless of name, and empty input produces empty output.
    """
    predictions = docs.select("doc_id", _predict_language(docs, model).alias("found"))
    ambiguous = (F.col("found.lead") < min_probability_gap).alias("ambiguous")
    return predictions.select("doc_id", "found.lang_pred", "found.score", ambiguous)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_probability_gap: float = 0.2,
) -> DataFrame:
    """Filter to rows unambiguously in one of ``languages`` (default: all the model's languages)."""
    prediction = _predict_language(docs, model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.where(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["lead"] >= min_probability_gap)
    )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return +1/-1 codewords: exhaustive for few languages, else the best of 200 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile(2 * (np.arange(n_languages) % 2) - 1, (n_bits, 1))
    rng = np.random.default_rng(n_languages)
    candidates = (rng.permuted(balanced_splits, axis=1).T for _ in range(200))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    schema = "lang_pred string, score double, lead double"
    return _apply_model(
        docs, model, lambda worker_model, texts: worker_model.decode(texts), schema
    )


def _apply_model(
    docs: DataFrame,
    model: LanguageModel,
    predict_fn: Callable[[LanguageModel, pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``predict_fn`` to the text column in a UDF, broadcasting the model as plain arrays."""
    broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict_udf = make_text_udf(
        lambda texts: predict_fn(LanguageModel(**broadcast_fields.value), texts),
        return_type,
        _CHUNK_BYTES,
    )
    return predict_udf(valid_utf8_text())


def _extract_ngram_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram order, yield a feature index per byte plus per-text offsets and counts.

    The index is 0 where no full n-gram fits. N-grams are taken from the lowercased words with one
    space before, between and after them.
    """
    words = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(
            "", translate_bytes(pc.utf8_lower(texts), _NON_LETTERS_TO_SPACE), "", " "
        )
    )
    data, offsets = text_bytes(pc.binary_join(words, " "))
    byte_windows = sliding_uint64(data).copy()
    lengths = np.diff(offsets)
    for order in _NGRAM_ORDERS:
        features = (
            mask_prefix_bytes(byte_windows, order) * GOLDEN_RATIO_64
            >> 64 - _FEATURE_BITS
        ).view(np.int64)
        n_incomplete = np.minimum(lengths, order - 1)
        features[concat_ranges(offsets[1:] - n_incomplete, n_incomplete)] = 0
        yield features, offsets, lengths - n_incomplete


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            counts = counts_by_language.setdefault(
                language, np.zeros(1 << _FEATURE_BITS)
            )
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, texts in iter_text_chunks(language_texts, _CHUNK_BYTES):
                for features, _, _ in _extract_ngram_features(texts):
                    np.add.at(counts, features, 1.0)
    for language, counts in counts_by_language.items():
        counts[0] = 0
        if counts.any():
            slices = matrix_to_list_array(counts.reshape(-1, _SLICE_SIZE))
            columns = [pa.repeat(language, len(slices)), np.arange(len(slices)), slices]
            yield pa.record_batch(columns, ["lang", "slice", "vector"])


def _fit_bit_classifiers(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Fit naive Bayes per bit, scaled so the closest language in each class has margin 1 or -1."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    weights = np.zeros((counts.shape[1], codes.shape[1]), np.float32)
    for bit, is_positive in enumerate(codes.T > 0):
        smoothing = _SMOOTHING * (frequencies.mean(axis=0) + 1 / counts.shape[1])
        log_odds = np.log(
            (frequencies[is_positive].mean(0) + smoothing)
            / (frequencies[~is_positive].mean(0) + smoothing)
        )
        mean_log_odds = frequencies @ log_odds
        min_positive = mean_log_odds[is_positive].min()
        max_negative = mean_log_odds[~is_positive].max()
        if min_positive > max_negative:
            weights[:, bit] = (2 * log_odds - min_positive - max_negative) / (
                min_positive - max_negative
            )
    return weights * counts.any(axis=0)[:, None]


def _estimate_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each classifier's smoothed accuracy by language, scaled to mean 1 per language."""
    votes = _apply_model(
        sample,
        model,
        lambda worker_model, texts: matrix_to_list_array(
            np.sign(worker_model.margins(texts))
        ),
        "array<double>",
    )
    votes_df = sample.select("lang", F.array_append(votes, 1.0).alias("vector"))
    totals_by_language = {
        row["lang"]: row["vector"] for row in sum_vectors(votes_df, "lang").to_pylist()
    }
    zero_totals = [0.0] * (model.codes.shape[1] + 1)
    totals = np.array(
        [totals_by_language.get(language, zero_totals) for language in model.languages]
    )
    n_correct = (totals[:, -1:] + totals[:, :-1] * model.codes) / 2 + 1
    return n_correct / n_correct.mean(axis=1, keepdims=True)
