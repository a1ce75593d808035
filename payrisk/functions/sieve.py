"""Bloom filter to prune rows before a shuffle when the other side is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.frames import aggregate, is_broadcastable

# Sized for about 16 million keys (32 MB). More keys only increase the false positive rate.
MAX_BLOCKS = 1 << 18
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 4 * _WORDS_PER_BLOCK

# The low bits of a key's hash select four bits in one word; the high bits select the block.
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(4)
)
_WORD_INDEX_EXPR = f"int(shiftright(_hash, 24) & {_WORDS_PER_BLOCK - 1})"


class KeyBloomFilter:
    """A broadcast Bloom filter built from the ``on`` expressions evaluated over ``keys``.

    It has no false negatives and a false positive rate below 1%, so it must be followed by an exact
    join. ``keys`` is read more than once and should be materialized. Inputs small enough to
    broadcast are not worth filtering and pass through unchanged.
    """

    def __init__(
        self, keys: DataFrame, on: Sequence[str], n_keys: int | None = None
    ) -> None:
        self._keys = keys
        self._on = on
        self._n_keys = n_keys

    @cached_property
    def _block(self) -> str:
        n_keys = self._keys.count() if self._n_keys is None else self._n_keys
        n_blocks = min(n_keys // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        return f"shiftrightunsigned(_hash, 32) % {n_blocks} as _sieve_block"

    @cached_property
    def _blocks(self) -> DataFrame:
        words = (
            f"bit_or(if(_word = {word}, _bits, 0L))" for word in range(_WORDS_PER_BLOCK)
        )
        partitioned = (
            self._hashed(self._keys)
            .select("_hash", "_sieve_block")
            .repartition("_sieve_block")
        )
        return aggregate(
            partitioned.selectExpr(
                "_sieve_block",
                f"{_WORD_INDEX_EXPR} as _word",
                f"{_BIT_MASK_EXPR} as _bits",
            ),
            ["_sieve_block"],
            f"array({', '.join(words)}) as _words",
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._where(df, True)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rejected rows, whose key is definitely not in the filter."""
        return self._where(df, False)

    def marked(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true for rows that pass the filter."""
        if not self._can_stop(df):
            return df.withColumn(name, F.lit(True))
        probed = self._hashed(df).join(
            F.broadcast(self._blocks), "_sieve_block", "left"
        )
        might_contain = (
            f"(~coalesce(_words[{_WORD_INDEX_EXPR}], 0L) & ({_BIT_MASK_EXPR})) = 0"
        )
        return probed.select(*df.columns, F.expr(might_contain).alias(name))

    def _where(self, df: DataFrame, passes: bool) -> DataFrame:
        return self.marked(df, "_passes").where(f"_passes = {passes}").drop("_passes")

    def _can_stop(self, df: DataFrame) -> bool:
        # Equal values of different types hash differently, so filtering needs matching key types.
        return self._key_types(df) == self._key_types(
            self._keys
        ) and not is_broadcastable(df)

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed = df.selectExpr("*", f"xxhash64({', '.join(self._on)}) as _hash")
        return hashed.selectExpr("*", self._block)

    def _key_types(self, df: DataFrame) -> list[str]:
        return [dtype for _, dtype in df.selectExpr(*self._on).dtypes]
