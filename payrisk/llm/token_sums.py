"""Score documents with a count-based model that is fit on the corpus and too large to broadcast.

Counts are tree-aggregated, and model values are sent back along the same route. Each document block
hash-partitions its distinct tokens into cells (intermediate partitions shared by a fixed number of
blocks), emitting one row of arrays per cell. A cell therefore holds about one block's worth of
tokens, regardless of corpus size. Only each cell's distinct tokens are exploded into rows, which
are aggregated, converted to model values and joined back. The cells then return the requested
values to their blocks, and each block sums them per document.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from payrisk.functions.frames import aggregate, hot_join
from payrisk.llm.arrays import to_list_array, lengths_to_offsets, segment_sums
from payrisk.llm.corpus import KEY_SCHEMA, KEY_TYPE, TextBlocks
from payrisk.llm.texts import Tokens, iter_text_chunks, hash_tokens
from payrisk.sources.scratch import materialize, materialize_with_cleanup

BLOCKS_PER_CELL = 64

Tokenize = Callable[[pa.Array], Tokens]


class CountModel(NamedTuple):
    """A tokenizer (Spark type ``long`` or ``binary``) and an estimator mapping counts to values.

    ``estimate`` receives every ``token`` in the corpus with its training ``count``, which may be 0,
    and returns each ``token`` with one or more double columns.
    """

    token_type: str
    tokenize: Tokenize
    estimate: Callable[[DataFrame], DataFrame]


def sum_token_values(blocks: TextBlocks, model: CountModel) -> DataFrame:
    """Return ``n_tokens`` and the sum of each model value column for every ``key``.

    The model is fit on the rows where ``learned`` is true.
    """
    tokenize = model.tokenize
    n_cells = min(blocks.count, BLOCKS_PER_CELL)

    def compute_sums() -> DataFrame:
        block_tokens_df = materialize(
            blocks.apply(
                lambda block: _count_block_tokens(block, tokenize, n_cells),
                f"cell int, sender int, token array<{model.token_type}>, count array<long>",
            ),
            "block-tokens",
        )
        cell_tokens_df = materialize(
            blocks.grouped(block_tokens_df, "cell").applyInArrow(
                _merge_token_counts, f"cell int, token {model.token_type}, count long"
            ),
            "cell-tokens",
        )
        values_df = model.estimate(
            materialize(
                aggregate(cell_tokens_df, ["token"], "sum(count) as count"),
                "token-counts",
            )
        )
        value_cols = [column for column in values_df.columns if column != "token"]
        cell_values_df = materialize(
            hot_join(cell_tokens_df.drop("count"), values_df, ["token"]), "cell-values"
        )
        cells = blocks.grouped(block_tokens_df.drop("count"), "cell").cogroup(
            blocks.grouped(cell_values_df, "cell")
        )
        block_values_df = cells.applyInArrow(
            lambda requests, cell_values: _look_up_token_values(
                requests, cell_values, value_cols
            ),
            ", ".join(
                [
                    "cell int, sender int",
                    *(f"{name} array<double>" for name in value_cols),
                ]
            ),
        )
        return blocks.apply_with(
            block_values_df,
            lambda block, block_values: _sum_block_values(
                block, block_values, tokenize, value_cols
            ),
            ", ".join(
                [
                    KEY_SCHEMA,
                    "n_tokens long",
                    *(f"{name} double" for name in value_cols),
                ]
            ),
        )

    return materialize_with_cleanup(
        blocks.spark, "token-sums", compute_sums
    ).dropDuplicates(["key"])


def _partition_vocabulary(
    vocabularies: list[pa.Array], n_cells: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the distinct tokens hash-partitioned by cell, and each input token's index into them.

    The order depends only on the set of tokens, so lookup results can omit the tokens themselves.
    """
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    cell_ids = (hash_tokens(merged.dictionary) % np.uint64(n_cells)).astype(np.int16)
    order = pc.sort_indices(merged.dictionary).to_numpy().view(np.int64)
    order = order[np.argsort(cell_ids[order], kind="stable")]
    indices = np.empty(len(order), np.int32)
    indices[order] = np.arange(len(order))
    offsets = pa.array(
        lengths_to_offsets(np.bincount(cell_ids, minlength=n_cells)), pa.int32()
    )
    by_cell = pa.ListArray.from_arrays(offsets, merged.dictionary.take(order))
    return by_cell, indices[merged.indices.to_numpy()]


def _count_block_tokens(block: pa.Table, tokenize: Tokenize, n_cells: int) -> pa.Table:
    row_weights = block["learned"].to_numpy() * block["copies"].to_numpy().astype(float)
    vocabularies, counts = [], []
    for rows, texts in iter_text_chunks(block["text"]):
        tokens = tokenize(texts)
        token_weights = np.repeat(row_weights[rows], np.diff(tokens.offsets))
        vocabularies.append(tokens.vocabulary)
        counts.append(
            np.bincount(tokens.ids, token_weights, minlength=len(tokens.vocabulary))
        )
    by_cell, indices = _partition_vocabulary(vocabularies, n_cells)
    totals = np.bincount(indices, np.concatenate(counts)).astype(np.int64)
    block_id = block["block"][0]
    return pa.table(
        {
            "cell": block_id.as_py() // n_cells * n_cells
            + np.arange(n_cells, dtype=np.int32),
            "sender": pa.repeat(block_id, n_cells),
            "token": by_cell,
            "count": to_list_array(totals, by_cell.offsets.to_numpy()),
        }
    )


def _merge_token_counts(cell: pa.Table) -> pa.Table:
    merged = cell["token"].combine_chunks().flatten().dictionary_encode()
    totals = np.bincount(
        merged.indices.to_numpy(), pc.list_flatten(cell["count"]).to_numpy()
    )
    cell_ids = pa.repeat(cell["cell"][0], len(totals))
    return pa.table(
        {"cell": cell_ids, "token": merged.dictionary, "count": totals.astype(np.int64)}
    )


def _look_up_token_values(
    requests: pa.Table, cell_values: pa.Table, value_cols: list[str]
) -> pa.Table:
    token_lists = requests["token"].combine_chunks()
    indices = pc.index_in(
        token_lists.flatten(), cell_values["token"].combine_chunks()
    ).to_numpy()
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    values = {
        name: to_list_array(cell_values[name].to_numpy()[indices], offsets)
        for name in value_cols
    }
    return pa.table({"cell": requests["cell"], "sender": requests["sender"], **values})


def _sum_block_values(
    block: pa.Table, block_values: pa.Table, tokenize: Tokenize, value_cols: list[str]
) -> pa.Table:
    chunks = [tokenize(texts) for _, texts in iter_text_chunks(block["text"])]
    _, indices = _partition_vocabulary(
        [chunk.vocabulary for chunk in chunks], n_cells=len(block_values)
    )
    indices = np.split(
        indices, lengths_to_offsets([len(chunk.vocabulary) for chunk in chunks])[1:-1]
    )
    block_values = block_values.sort_by("cell")

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                segment_sums(values[idx][chunk.ids], chunk.offsets)
                for idx, chunk in zip(indices, chunks)
            ]
        )

    return pa.table(
        {
            "key": block["key"].cast(KEY_TYPE),
            "n_tokens": np.concatenate([np.diff(chunk.offsets) for chunk in chunks]),
            **{
                name: sum_per_document(pc.list_flatten(block_values[name]).to_numpy())
                for name in value_cols
            },
        }
    )
