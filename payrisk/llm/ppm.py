"""A pretrained byte-level prediction by partial matching (PPM) model (Cleary and Witten, 1984).

The context trie is stored as one table per depth. Each node is an integer that packs a context and
the next symbol at nine bits per symbol, so siblings share ``node >> 9`` and the low bits identify
the same symbol in the next lower-order context. No grouping or join key has more than 257 rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrisk.functions.frames import aggregate
from payrisk.llm.arrays import factorize
from payrisk.llm.texts import Tokens, text_bytes
from payrisk.llm.token_sums import CountModel

# Marks the end of a text and pads the context before its start.
BOUNDARY_SYMBOL = 256
MAX_ORDER = 6

_BITS_PER_SYMBOL = 9


def build_ppm_model(
    order: int, preprocess: Callable[[pa.Array], pa.Array] | None = None
) -> CountModel:
    """Build a PPM model with contexts of up to ``order`` bytes; ``score`` is a log10 probability."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    return CountModel(
        "long",
        lambda texts: _extract_max_order_nodes(
            preprocess(texts) if preprocess else texts, order
        ),
        lambda counts: compute_node_probabilities(counts, order).selectExpr(
            "token", "log10(mass / total) as score"
        ),
    )


def compute_node_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute the symbol probability, ``mass / total``, of each node (``token``) from its ``count``.

    Escape probabilities use method D: each symbol seen in a context contributes half a count to
    the escape. After an escape, symbols seen in the higher-order context are excluded from the
    lower-order one. Unseen contexts are skipped without penalty. Lower-order contexts count a symbol
    once per higher-order context containing it (update exclusion). Order 0 backs off to a uniform
    distribution.
    """
    if order == 0:
        nodes = counts.selectExpr(
            "*", "1d as shorter_mass", f"{BOUNDARY_SYMBOL + 1}d as shorter_total"
        )
    else:
        with_suffix = counts.selectExpr(
            "*", f"token & {(1 << _BITS_PER_SYMBOL * order) - 1} as shorter"
        )
        backoff_counts = aggregate(
            with_suffix, ["shorter as token"], "count_if(count > 0) as count"
        )
        backoff_probs = compute_node_probabilities(backoff_counts, order - 1)
        nodes = with_suffix.join(
            backoff_probs.toDF("shorter", "shorter_mass", "shorter_total"), "shorter"
        )

    context_window = "over (partition by context)"
    nodes = nodes.selectExpr(
        "*", f"shiftright(token, {_BITS_PER_SYMBOL}) as context"
    ).selectExpr(
        "*",
        f"sum(count) {context_window} as n_seen",
        f"count_if(count > 0) {context_window} / 2 as escape",
        f"sum(if(count > 0, shorter_mass, 0)) {context_window} as excluded",
    )
    return nodes.selectExpr(
        "token",
        "case when count > 0 then count - 0.5d"
        " when n_seen > 0 then escape * shorter_mass / (shorter_total - excluded)"
        " else shorter_mass end as mass",
        "if(n_seen > 0, double(n_seen), shorter_total) as total",
    )


def _extract_max_order_nodes(texts: pa.Array, order: int) -> Tokens:
    """Encode each byte and end-of-text marker as a node with its ``order`` preceding symbols."""
    data, offsets = text_bytes(texts)
    symbols = np.insert(data.astype(np.int16), offsets[1:], BOUNDARY_SYMBOL)
    offsets = offsets + np.arange(len(offsets))
    lagged_symbols = [symbols]
    for _ in range(order):
        lagged_symbols.append(np.roll(lagged_symbols[-1], 1))
        lagged_symbols[-1][offsets[:-1]] = BOUNDARY_SYMBOL
    nodes = lagged_symbols.pop().astype(np.int64)
    while lagged_symbols:
        nodes <<= _BITS_PER_SYMBOL
        nodes |= lagged_symbols.pop()
    distinct_nodes, ids = factorize(nodes)
    return Tokens(pa.array(distinct_nodes), ids, offsets)
