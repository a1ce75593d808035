"""Rank documents for query items with integer BM25, scoring identical bags of words once.

A document's score depends only on its frequencies of the query terms and its length factor ``m``.
Documents that agree on both form an equivalence class, regardless of their other terms. Each class
is scored once against all items, and the top classes are exploded into their member documents.

Items are processed in size-bounded blocks, with one corpus scan per block. Document text is never
shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.frames import aggregate, top_n_per_group, union
from payrisk.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from payrisk.llm.corpus import MAX_DOC_ID, doc_id_sort_key, valid_utf8_text
from payrisk.llm.texts import (
    ROW_BYTES,
    Tokens,
    iter_text_chunks,
    translate_bytes,
    words,
)
from payrisk.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

ITEM_BLOCK_BYTES = 8 << 20

# Lower-case ASCII letters and treat non-alphanumeric ASCII characters as term delimiters.
_ALPHANUMERIC_BYTES = (string.ascii_letters + string.digits).encode()
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or b in _ALPHANUMERIC_BYTES else 32 for b in range(256)
).lower()

_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: saturation ``k1`` in tenths and length normalisation ``b`` in percent.

    Given N documents with at least one term and L terms in total, a document of n terms has
    ``m = 100 - b + b n N div L``. A term with document frequency df has the IDF weight
    ``floor(1000 ln((2 N + 2) / (2 df + 1)))``. At term frequency tf, it contributes that weight
    times ``10^9 tf div (1000 tf + k1 m)`` to the score.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("expected k1_tenths >= 0 and 0 <= b_percent <= 100")


class _InvertedIndex(NamedTuple):
    """Maps ``vocabulary`` term ``t`` to its item postings, ``holders[offsets[t]:offsets[t + 1]]``."""

    ids: pa.Array
    vocabulary: pa.Array
    offsets: np.ndarray
    holders: np.ndarray


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    scoring: Bm25 | None = None,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``top`` documents with a positive score for each item (``item_id``, ``text``).

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are
    broken by ascending id, nulls last. Full texts are tokenized into runs of ASCII letters, digits
    and non-ASCII characters. Only A to Z are lower-cased, and each item's terms are deduplicated.

    Null or empty texts have no terms and never match. Duplicate documents are counted and ranked
    individually. Identical items are deduplicated, while different texts that share an ``item_id``
    (which may be null) are ranked independently. Extra columns are ignored regardless of name, and
    the result is empty if either input is empty.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    texts = docs.select(doc_id_sort_key().alias("member"), valid_utf8_text())
    rank_block = partial(
        _rank_for_item_block, texts, top=top, scoring=scoring or Bm25()
    )
    return union(
        materialize_with_cleanup(
            docs.sparkSession, "ranked", partial(rank_block, block)
        )
        for block in _split_item_blocks(items, block_bytes)
    )


def _split_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash distinct items into blocks of at most ``block_bytes``, excluding each one's largest item."""
    distinct_df = materialize(
        items.select("item_id", valid_utf8_text()).distinct(), "items"
    )
    size_expr = f"bigint(octet_length(text)) + {ROW_BYTES}"
    n_blocks = 1
    while True:
        block_expr = f"pmod(xxhash64(item_id, text), {n_blocks})"
        sizes = dict(
            aggregate(
                distinct_df, [block_expr], f"sum({size_expr}) - max({size_expr})"
            ).collect()
        )
        if (max_size := max(sizes.values(), default=0)) <= block_bytes:
            return [
                distinct_df.where(f"{block_expr} = {block_id}")
                for block_id in sizes or [0]
            ]
        n_blocks = n_blocks * max_size // block_bytes + 1


def _tokenize_terms(texts: pa.Array) -> Tokens:
    return words(translate_bytes(texts, _TERM_TRANSLATION_TABLE))


def _count_pairs(
    keys: np.ndarray, values: np.ndarray, n_keys: int
) -> tuple[np.ndarray, ...]:
    """Count (key, value) pairs in CSR form: key offsets, sorted distinct values and counts."""
    pairs, counts = np.unique(keys.astype(np.int64) << 32 | values, return_counts=True)
    offsets = np.searchsorted(pairs >> 32, np.arange(n_keys + 1))
    return offsets, pairs.astype(np.int32), counts.astype(np.int32)


def _build_inverted_index(block: pa.Table) -> _InvertedIndex:
    terms = _tokenize_terms(block["text"].combine_chunks())
    offsets, postings, _ = _count_pairs(
        terms.ids, parent_indices(terms.offsets), len(terms.vocabulary)
    )
    return _InvertedIndex(
        block["item_id"].combine_chunks(), terms.vocabulary, offsets, postings
    )


def _rank_for_item_block(
    texts: DataFrame, block: DataFrame, top: int, scoring: Bm25
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    index_bc = sc.broadcast(index := _build_inverted_index(block.toArrow()))
    bags_df, corpus_stats = materialize_with_metrics(
        _build_term_bags(texts, index_bc),
        "bags",
        n_docs="count_if(n > 0)",
        n_terms="greatest(sum(n), 1)",
    )
    weights_bc = sc.broadcast(
        _compute_term_weights(bags_df, corpus_stats["n_docs"], len(index.vocabulary))
    )

    b = scoring.b_percent
    length_factor = f"{100 - b} + cast(n as decimal(12)) * {b * corpus_stats['n_docs']} div {corpus_stats['n_terms']}"
    classes_df = _group_equivalent_documents(
        bags_df.where("size(terms) > 0").withColumn("m", F.expr(length_factor)), top
    )
    id_type = block.schema["item_id"].dataType.simpleString()
    top_classes_df = classes_df.mapInArrow(
        lambda batches: _select_top_classes(
            batches, index_bc.value, weights_bc.value, top, scoring
        ),
        f"item long, score long, members array<long>, item_id {id_type}",
    )
    members_df = top_classes_df.selectExpr(
        "item", "item_id", "score", "explode(members) as member"
    )
    return top_n_per_group(
        members_df, ["item"], "score desc, member", top, "rank"
    ).selectExpr("item_id", "rank", f"nullif(member, {MAX_DOC_ID}L) as doc_id", "score")


def _build_term_bags(texts: DataFrame, index_bc: Broadcast) -> DataFrame:
    """Return each document's length in terms, its matching query ``terms`` and their ``counts``."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                tokens = _tokenize_terms(chunk)
                vocab_to_term = pc.index_in(
                    tokens.vocabulary, index_bc.value.vocabulary
                ).fill_null(-1)
                term_ids = vocab_to_term.to_numpy()[tokens.ids]
                row_idx = parent_indices(tokens.offsets)[term_ids >= 0]
                term_ids = term_ids[term_ids >= 0]
                offsets, terms, counts = _count_pairs(row_idx, term_ids, len(chunk))
                columns = {
                    "member": batch["member"][rows],
                    "n": np.diff(tokens.offsets),
                }
                bags = {
                    "terms": to_list_array(terms, offsets),
                    "counts": to_list_array(counts, offsets),
                }
                yield pa.record_batch(columns | bags)

    return texts.mapInArrow(
        count_terms, "member long, n long, terms array<int>, counts array<int>"
    )


def _compute_term_weights(bags_df: DataFrame, n_docs: int, n_terms: int) -> np.ndarray:
    idf_expr = f"floor(1000 * ln({2 * n_docs + 2}D / (2 * count(*) + 1))) as weight"
    idf_table = aggregate(
        bags_df.selectExpr("explode(terms) as term"), ["term"], idf_expr
    ).toArrow()
    weights = np.zeros(n_terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _group_equivalent_documents(bags_df: DataFrame, top: int) -> DataFrame:
    """Group documents by term bag and ``m``, keeping the ``top`` smallest ids as ``members``.

    Larger ids can never rank. Rows are partitioned and sorted by hash, and only compared in full
    when hashes match. Each task emits at most ``top`` members per class, which keeps the shuffle
    small even for very large classes.
    """
    group_keys = ["hash", "m", "terms", "counts"]
    hashed_df = bags_df.selectExpr(
        "xxhash64(m, terms, counts) as hash", *group_keys[1:], "member"
    )
    top_members_df = top_n_per_group(hashed_df, group_keys, "member", top)
    return aggregate(
        top_members_df, group_keys, "sort_array(collect_list(member)) as members"
    ).drop("hash")


def _select_top_classes(
    batches: Iterable[pa.RecordBatch],
    index: _InvertedIndex,
    weights: np.ndarray,
    top: int,
    scoring: Bm25,
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's ``top`` classes per item, ranked by score and then first member.

    These classes are guaranteed to contain the partition's top documents for the item.
    """
    top_batches = []
    min_scores = np.ones(len(index.ids), np.int64)
    for classes in (
        chunk for batch in batches for chunk in _split_to_fit_buffer(batch, index)
    ):
        scores = _compute_score_matrix(classes, index, weights, scoring)
        row, item = np.nonzero(scores >= min_scores)
        if not len(row):
            continue
        matches = {
            "item": item,
            "score": scores[row, item],
            "members": classes["members"].take(row),
        }
        candidates = pa.concat_batches([*top_batches, pa.record_batch(matches)])
        item = candidates["item"].to_numpy()
        score = candidates["score"].to_numpy()
        order = np.lexsort(
            (pc.list_element(candidates["members"], 0).to_numpy(), -score, item)
        )
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        top_batches = [candidates.take(order[rank < top])]
        cutoff_idx = order[rank == top - 1]
        min_scores[item[cutoff_idx]] = score[cutoff_idx]
    for rows in top_batches:
        yield rows.append_column("item_id", index.ids.take(rows["item"]))


def _split_to_fit_buffer(
    classes: pa.RecordBatch, index: _InvertedIndex
) -> Iterator[pa.RecordBatch]:
    """Yield slices of classes whose score matrix and per-term updates fit in a small buffer."""
    update_offsets = lengths_to_offsets(
        np.diff(index.offsets)[classes["terms"].flatten().to_numpy()]
    )
    starts = lengths_to_offsets(classes["terms"].value_lengths().to_numpy())[:-1]
    buffer_offsets = update_offsets[starts] + np.arange(len(classes)) * len(index.ids)
    for start, end in pairwise(
        run_offsets(buffer_offsets // _CELLS_PER_BATCH).tolist()
    ):
        yield classes[start:end]


def _compute_score_matrix(
    classes: pa.RecordBatch, index: _InvertedIndex, weights: np.ndarray, scoring: Bm25
) -> np.ndarray:
    """Compute the BM25 score matrix, with one row per class and one column per item."""
    term_ids, tf = (
        classes[name].flatten().to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    row_idx = parent_indices(
        lengths_to_offsets(classes["terms"].value_lengths().to_numpy())
    )
    saturated_tf = (
        10**9 * tf // (1000 * tf + scoring.k1_tenths * classes["m"].to_numpy()[row_idx])
    )
    n_postings = index.offsets[term_ids + 1] - index.offsets[term_ids]
    item_idx = index.holders[concat_ranges(index.offsets[term_ids], n_postings)]
    scores = np.zeros(len(classes) * len(index.ids), np.int64)
    flat_idx = np.repeat(row_idx * len(index.ids), n_postings) + item_idx
    np.add.at(scores, flat_idx, np.repeat(weights[term_ids] * saturated_tf, n_postings))
    return scores.reshape(len(classes), len(index.ids))
