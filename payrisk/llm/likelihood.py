"""Score document likelihood under count-based language models trained on the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.frames import hot_join
from payrisk.llm.corpus import BLOCK_BYTES, TextBlocks, document_key, text_or_empty
from payrisk.llm.ppm import build_ppm_model
from payrisk.llm.texts import Tokens, words
from payrisk.llm.token_sums import CountModel, sum_token_values

# Words never contain whitespace, so this token cannot collide with one.
_END_TOKEN = b"\n"


def score_documents(
    docs: DataFrame,
    train: Column,
    order: int = 5,
    normalize: bool = True,
    block_bytes: int = 2 * BLOCK_BYTES,
) -> DataFrame:
    """Score all documents under two models trained on the rows where ``train`` is true.

    ``score`` is the log10 probability of the text's bytes and end token under :mod:`ppm`, and
    ``code_bits`` is the equivalent code length. ``base_score`` is the baseline: the log10
    probability of the words and end token (``n_tokens`` in total, ``n_known`` seen in training)
    under a unigram model with add-one smoothing, trained on ``train_tokens`` tokens. Words are
    ASCII-lowercased. With ``normalize``, the byte model reads those words joined by single spaces,
    so both models score the same content; otherwise it reads the raw text.

    Null or empty text is scored as just the end token. A null ``train`` is treated as false.
    Duplicate rows are each counted and scored, and ids do not affect scores. With no training rows,
    all symbols are equally likely. Training rows score higher than held-out rows, so only compare
    scores within the same set.
    Other columns are ignored regardless of their names, and empty input gives empty output.
    """
    is_train = F.coalesce(train, F.lit(False)).alias("learned")
    blocks = TextBlocks(
        docs.select(document_key(), text_or_empty(), is_train), block_bytes
    )
    byte_scores = sum_token_values(
        blocks, build_ppm_model(order, _normalize_text if normalize else None)
    ).drop("n_tokens")
    word_scores = sum_token_values(
        blocks, CountModel("binary", _tokenize_with_end_token, _add_one_smoothing)
    )
    return hot_join(
        docs.select(document_key()), word_scores.join(byte_scores, "key"), ["key"]
    ).selectExpr(
        "key.doc_id",
        "n_tokens",
        "bigint(known) as n_known",
        "bigint(train_tokens) as train_tokens",
        "base_score",
        "score",
        "-score * log2(10) as code_bits",
    )


def _normalize_text(texts: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.binary_join(pc.ascii_split_whitespace(trimmed), " ")


def _tokenize_with_end_token(texts: pa.Array) -> Tokens:
    vocabulary, ids, offsets = words(pc.ascii_lower(texts))
    return Tokens(
        pa.concat_arrays([vocabulary.cast(pa.binary()), pa.array([_END_TOKEN])]),
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _add_one_smoothing(counts: DataFrame) -> DataFrame:
    """Compute each token's log10 probability with add-one smoothing.

    The training token count is attached to the end token, which occurs exactly once per document,
    so summing over a document's tokens recovers it.
    """
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    return counts.selectExpr(
        "token",
        f"log10((count + 1) / {total_tokens + vocab_size + 1}d) as base_score",
        "double(count > 0) as known",
        f"if(token = X'{_END_TOKEN.hex()}', {total_tokens}d, 0d) as train_tokens",
    )
