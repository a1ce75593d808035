"""Fixed-size document fingerprints by one-permutation MinHash, in built-in functions only.

Each shingle is hashed once, and the hash's top bits choose its bin (Li, Owen and Zhang, 2012). An
empty bin borrows from the first filled one on a probe sequence of its own (optimal densification;
Shrivastava, 2017). A few low bits of each bin are packed into hexadecimal digits.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.corpus import bind

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_HASHED_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints of ``n_bins`` times ``bits`` bits; only those of equal settings compare."""

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("shingles need a word, and bits must be 1, 2, 4, 8 or 16")
        if self.n_bins < _WORD_BITS or self.n_bins.bit_count() != 1:
            raise ValueError(f"n_bins must be a power of two from {_WORD_BITS} on")

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of a whole text, whatever its case and white space; never null.

        A text with fewer words than a shingle is one shingle, so null, empty and blank texts all
        have the same fingerprint, which is unlike that of any other text.
        """
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        steps = [
            self._sorted_hashes,
            self._bin_minima,
            self._bins,
            self._densified,
            self._packed,
        ]
        return reduce(bind, steps, words)

    def similarity(self, left: Column, right: Column) -> Column:
        """The estimated Jaccard similarity of two fingerprints' shingles, from 0 to 1.

        Bins agree by chance once in ``2 ** bits`` times, which is corrected for (Li and König,
        2010). Equal fingerprints give exactly 1, and a null one gives null.
        """
        lowest_bits = sum(1 << at for at in range(0, _WORD_BITS, self.bits))

        def n_differing(pair: Column, start: Column) -> Column:
            a, b = (
                F.conv(F.substring(pair[i], start, _WORD_DIGITS), 16, 10)
                for i in (0, 1)
            )
            return bind(
                a.cast("long").bitwiseXOR(b.cast("long")),
                lambda changed: F.bit_count(
                    _bitwise_or_all(
                        F.shiftright(changed, at) for at in range(self.bits)
                    ).bitwiseAND(lowest_bits)
                ),
            )

        starts = F.lit(list(range(1, self.n_bins * self.bits // 4, _WORD_DIGITS)))
        differing = bind(
            F.array(left, right),
            lambda pair: F.aggregate(
                starts, F.lit(0), lambda n, at: n + n_differing(pair, at)
            ),
        )
        unrelated = self.n_bins * (1 - 0.5**self.bits)
        return bind(
            differing,
            lambda n: F.when(n >= unrelated, 0.0).otherwise(1 - n / unrelated),
        )

    def _sorted_hashes(self, words: Column) -> Column:
        last = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last)
        hashes = F.transform(
            starts, lambda at: F.xxhash64(F.slice(words, at, self.shingle_words))
        )
        return F.sort_array(hashes)

    def _bin_of(self, hashed: Column) -> Column:
        """The bins rise with the signed hash, so sorted hashes are grouped by bin."""
        return (
            F.shiftright(hashed, 65 - self.n_bins.bit_length()) + self.n_bins // 2
        ).cast("int")

    def _bins_skipped(self, hashes: Column, hashed: Column, index: Column) -> Column:
        previous = F.coalesce(self._bin_of(F.get(hashes, index - 1)), F.lit(-1))
        return self._bin_of(hashed) - previous - 1

    def _bin_minima(self, hashes: Column) -> Column:
        return F.filter(
            hashes, lambda hashed, i: self._bins_skipped(hashes, hashed, i) >= 0
        )

    def _bins(self, minima: Column) -> Column:
        """The ``minima``, and the same ``by_bin`` with nulls for the empty bins before them."""

        def after_gap(hashed: Column, index: Column) -> Column:
            n_empty = self._bins_skipped(minima, hashed, index)
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), n_empty), F.array(hashed)
            )

        by_bin = F.flatten(F.transform(minima, after_gap))
        return F.struct(minima.alias("minima"), by_bin.alias("by_bin"))

    def _densified(self, bins: Column) -> Column:
        """A value for every bin. All texts probe in the same order: the bin itself, some hashed
        picks, then all bins in a hashed order, whose first filled bin is found among the minima.
        """

        def value(own: Column) -> Column:
            picks = (
                self._bin_of(F.xxhash64(own, F.lit(-1 - n)))
                for n in range(_HASHED_PROBES)
            )
            ranked = F.transform(
                bins["minima"],
                lambda h: F.struct(F.xxhash64(own, self._bin_of(h)), h.alias("h")),
            )
            probes = (F.get(bins["by_bin"], at) for at in (own, *picks))
            # Hashed with the bin, a minimum that many bins borrow gives each of them other bits.
            return F.xxhash64(F.coalesce(*probes, F.array_min(ranked)["h"]), own)

        return F.transform(F.sequence(F.lit(0), F.lit(self.n_bins - 1)), value)

    def _packed(self, values: Column) -> Column:
        per_word = _WORD_BITS // self.bits

        def digits(first: Column) -> Column:
            low_bits = (
                values[first + i].bitwiseAND((1 << self.bits) - 1)
                for i in range(per_word)
            )
            word = _bitwise_or_all(
                F.shiftleft(low, i * self.bits) for i, low in enumerate(low_bits)
            )
            return F.lpad(F.hex(word), _WORD_DIGITS, "0")

        firsts = F.sequence(F.lit(0), F.lit(self.n_bins - 1), F.lit(per_word))
        return F.lower(F.array_join(F.transform(firsts, digits), ""))


def fingerprint_documents(
    docs: DataFrame, scheme: Fingerprinter | None = None
) -> DataFrame:
    """Each row's ``doc_id`` and ``fingerprint``, without a shuffle. Equal texts get equal ones.

    A null text is an empty one, and repeated rows and those without an id each get a result.
    Other columns are ignored whatever their names, and an empty table gives an empty result.
    """
    fingerprint = (scheme or Fingerprinter()).fingerprint(F.col("text"))
    return docs.select("doc_id", fingerprint.alias("fingerprint"))


def _bitwise_or_all(bits: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
