"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002).

A mask such as ``1101111`` hashes seven consecutive words, skipping the third. Benchmark items and
documents are joined on these hashes, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.frames import aggregate, grid_join, hot_join, union
from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    matrix_to_list_array,
    mix64,
    parent_indices,
)
from payrisk.llm.corpus import document_key, with_document_key, valid_utf8_text
from payrisk.llm.texts import Tokens, iter_text_chunks, translate_bytes, words
from payrisk.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Word separators: ASCII punctuation, control characters, and typographic or full-width punctuation.
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-〃〈-】〔-〟・！-／：-＠［-｀｛-･]"
)

# Scripts written without spaces between words. Each character is tokenized as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]\p{M}*"

# A seed or context word is common if it occurs more than this many times in the benchmark.
MAX_RARE_FREQUENCY = 64

_FILTER_BITS_PER_SEED = 4096
_MAX_FILTER_BITS = 1 << 28
_CHUNK_BYTES = 1 << 18

Splitter = Callable[[pa.Array], Tokens]
Masks = dict[int, list[str]]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration. An overlap is ``min_matches`` matches in ``window`` aligned words.

    Items shorter than the window allow the same fraction of mismatches, rounded down, and items
    with fewer than ``exact_below`` words must match exactly. The ``masks`` are validated to detect
    every possible overlap, and dedicated masks are generated for short items they could miss.
    """

    masks: tuple[str, ...] = ("111111", "1101111", "1111011")
    window: int = 16
    min_matches: int = 13
    exact_below: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.exact_below <= self.min_matches <= self.window <= 32:
            raise ValueError("expected 0 < exact_below <= min_matches <= window <= 32")
        if any(
            not mask or mask.strip("01") or mask.strip("0") != mask
            for mask in self.masks
        ):
            raise ValueError("a mask is made of 0 and 1, and starts and ends with 1")
        if missed := self._missed(self.masks, self.window):
            raise ValueError(f"no mask hits an overlap in the words {missed}")

    def needed(self, n_words: int) -> int:
        """Return the number of matching words required for an item of at most ``window`` words."""
        max_mismatches = n_words * (self.window - self.min_matches) // self.window
        return n_words if n_words < self.exact_below else n_words - max_mismatches

    def masks_for(self, n_words: int) -> list[str]:
        """Return masks that detect every overlap at this item length, preferring higher weights."""
        if not self._missed(self.masks, n_words):
            return list(self.masks)
        for weight in range(min(mask.count("1") for mask in self.masks), 0, -1):
            masks = [
                ("1" * gap + "0").ljust(weight + 1, "1").strip("0")
                for gap in range(weight)
            ]
            if not self._missed(masks, n_words):
                break
        for candidate in masks[::-1]:
            if not self._missed(
                remaining := [mask for mask in masks if mask != candidate], n_words
            ):
                masks = remaining
        return masks

    def _missed(self, masks: Iterable[str], n_words: int) -> tuple[int, ...] | None:
        """Return the matching word positions of an overlap that no mask detects, or ``None``."""
        shifted_masks = [
            int(mask[::-1], 2) << pos for mask in masks for pos in range(n_words)
        ]
        for match_positions in combinations(range(n_words), self.needed(n_words)):
            mismatch_bits = ~sum(1 << pos for pos in match_positions)
            if all(mask & mismatch_bits for mask in shifted_masks):
                return match_positions
        return None


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Find overlaps between documents and benchmark items (``item_id``, ``text``).

    Returns one row per ``doc_id``, ``item_id`` and alignment. ``first_word`` and ``last_word`` are
    the overlap's zero-based positions in the document, and ``item_word`` is the item position
    aligned with ``first_word``. Case and punctuation are ignored, and in scripts without spaces
    each character is a word. There is no minimum item length; punctuation-only items are matched
    against whitespace-delimited tokens.

    Null or blank texts and empty tables, on either side, produce no overlaps. Overlaps from
    duplicate rows are reported once, null ids are passed through, and other columns are ignored.
    """
    overlaps = _compute_overlaps(docs, benchmark, seeds or SpacedSeeds())
    return overlaps.select(
        "key.doc_id", "item_id", "first_word", "last_word", "item_word"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Return each row's contamination flag, overlap count and longest overlap in words.

    See :func:`find_benchmark_overlaps` for the matching rules.
    """
    overlap_stats = aggregate(
        _compute_overlaps(docs, benchmark, seeds or SpacedSeeds()),
        ["key"],
        "count(*) as n_overlaps",
        "max(last_word - first_word + 1) as longest",
    )
    flagged = docs.select(document_key()).join(overlap_stats, "key", "left")
    return flagged.selectExpr(
        "key.doc_id",
        "n_overlaps is not null as contaminated",
        "coalesce(n_overlaps, 0) as n_overlaps",
        "coalesce(longest, 0) as longest_overlap_words",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    min_words: int = 1,
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_overlaps` and return the rest unchanged.

    An empty benchmark drops nothing. Overlaps shorter than ``min_words`` are ignored, which is
    useful when short items are boilerplate phrases.
    """
    overlaps = _compute_overlaps(docs, benchmark, seeds or SpacedSeeds())
    overlaps = overlaps.where(f"last_word - first_word + 1 >= {min_words}")
    return (
        with_document_key(docs)
        .join(overlaps.select("key"), "key", "left_anti")
        .select("row.*")
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    def compute() -> DataFrame:
        return union(
            _find_overlaps_for_splitter(docs, benchmark, seeds, *splitters)
            for splitters in splitter_pairs
        )

    splitter_pairs = (_tokenize_words, _tokenize_words), (
        words,
        _tokenize_symbol_only_texts,
    )
    return materialize_with_cleanup(docs.sparkSession, "overlaps", compute)


def _find_overlaps_for_splitter(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    doc_splitter: Splitter,
    item_splitter: Splitter,
) -> DataFrame:
    """Find overlaps for one tokenization, skipping the document scan if no item has seeds."""
    lengths = range(1, seeds.window + 1)
    masks = {length: seeds.masks_for(length) for length in lengths}
    min_matches_expr = f"array({', '.join(str(seeds.needed(n)) for n in lengths)})[length - 1] as needed"
    texts = benchmark.select(F.col("item_id").alias("key"), valid_utf8_text())
    item_seeds, metrics = materialize_with_metrics(
        _extract_seed_rows(texts, item_splitter, masks, seeds.window),
        "item-seeds",
        n_seeds="count(*)",
        lengths="coalesce(bit_or(shiftleft(1L, length)), 0)",
    )
    item_seeds = item_seeds.selectExpr(
        "key as item_id",
        "seed",
        "word as item_word",
        min_matches_expr,
        "around as item_around",
    )
    active_masks = sorted(
        {mask for n in lengths if metrics["lengths"] >> n & 1 for mask in masks[n]}
    )
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filter(item_seeds, metrics["n_seeds"])
    )
    texts = (docs if active_masks else docs.limit(0)).select(
        document_key(), valid_utf8_text()
    )
    doc_seeds = _extract_seed_rows(
        texts,
        doc_splitter,
        dict.fromkeys(lengths, active_masks),
        seeds.window,
        seed_filter,
    )
    alignments = aggregate(
        _verify_hits(_hits(doc_seeds, item_seeds, seeds), seeds),
        ["key", "item_id", "item_word - word as shift"],
        "min(first_word) as first_word",
        "max(last_word) as last_word",
    )
    return alignments.withColumn("item_word", F.expr("first_word + shift")).drop(
        "shift"
    )


def _hits(doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Join document and item seeds into candidate pairs, covering every pair within an overlap.

    The result may contain duplicates. To avoid a join explosion on boilerplate shared by many items
    and documents, common seeds are handled separately: overlaps containing a rare item word add it
    to the join key, and those with only common words go through :func:`_match_common_words`.
    """
    common_seeds, metrics = materialize_with_metrics(
        aggregate(item_seeds, ["seed"], "count(*) as size")
        .where(f"size > {MAX_RARE_FREQUENCY}")
        .select("seed"),
        "common-seeds",
        n_seeds="count(*)",
    )
    if not metrics["n_seeds"]:
        return hot_join(doc_seeds, item_seeds, ["seed"])

    def explode_context(df: DataFrame, context_col: str) -> DataFrame:
        return df.selectExpr("*", f"posexplode({context_col}) as (place, hash)").where(
            "hash <> 0"
        )

    doc_seeds, word_keys = materialize(doc_seeds, "probes"), ["seed", "place", "hash"]
    common_doc_seeds = hot_join(doc_seeds, common_seeds, ["seed"], "left_semi")
    context_words = explode_context(
        hot_join(item_seeds, common_seeds, ["seed"], "left_semi"), "item_around"
    )
    word_rarity = aggregate(
        context_words, word_keys, f"count(*) <= {MAX_RARE_FREQUENCY} as rare"
    )
    context_words = materialize(
        hot_join(context_words, word_rarity, word_keys), "item-words"
    )
    common_word_masks = aggregate(
        context_words,
        item_seeds.columns,
        "bit_or(if(rare, 0L, shiftleft(1L, place))) common",
    )
    candidate_dfs = (
        hot_join(
            doc_seeds,
            hot_join(item_seeds, common_seeds, ["seed"], "left_anti"),
            ["seed"],
        ),
        hot_join(
            explode_context(common_doc_seeds, "around"),
            context_words.where("rare"),
            word_keys,
        ),
        _match_common_words(common_doc_seeds, common_word_masks, seeds),
    )
    return union(
        hits.select(*doc_seeds.drop("seed").columns, *item_seeds.columns)
        for hits in candidate_dfs
    )


def _match_common_words(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Match documents against distinct ``common`` word patterns, then join back to the items."""
    item_patterns = materialize(
        item_seeds.selectExpr(
            "*", f"{_qualifying_window_bits('common', seeds)} as enough"
        )
        .where("enough <> 0")
        .selectExpr(
            "*",
            "transform(item_around, (hash, place) -> hash * getbit(enough, place)) as outline",
        ),
        "outlines",
    )
    patterns = item_patterns.selectExpr("seed", "outline as item_around", "needed")
    matches = _verify_hits(
        hot_join(doc_seeds, patterns.distinct(), ["seed"]), seeds
    ).selectExpr(*doc_seeds.columns, "item_around as outline", "needed")
    return grid_join(
        materialize(matches, "fitting"), item_patterns, ["seed", "outline", "needed"]
    )


def _qualifying_window_bits(bitmask_col: str, seeds: SpacedSeeds) -> str:
    """Build SQL that keeps ``bitmask_col`` bits in any window with at least ``needed`` bits set."""
    windows = (
        f"{bitmask_col} & {((1 << seeds.window) - 1) << i}L"
        for i in range(seeds.window)
    )
    return " | ".join(
        f"if(bit_count({bits}) >= needed, {bits}, 0L)" for bits in windows
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits within an overlap. Bit ``i`` of ``equal`` is set if context word ``i`` matches."""
    radius = seeds.window - 1
    match_exprs = (
        f"if(around[{i}] = item_around[{i}] and around[{i}] <> 0, {1 << i}L, 0L)"
        for i in range(2 * radius + 1)
    )
    return (
        hits.selectExpr("*", f"explode(array({' + '.join(match_exprs)})) as equal")
        .selectExpr("*", f"{_qualifying_window_bits('equal', seeds)} as matched")
        .where("matched <> 0")
        .selectExpr(
            "*",
            f"word - {radius} + length(bin(matched & -matched)) - 1 as first_word",
            f"word - {radius} + length(bin(matched)) - 1 as last_word",
        )
    )


def _build_seed_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a single-hash Bloom filter of at most 32 MB, indexed by the low bits of each seed.

    It prunes non-matching seeds before the join. Very large benchmarks only increase the false
    positive rate.
    """
    n_bits = min(_FILTER_BITS_PER_SEED << n_seeds.bit_length(), _MAX_FILTER_BITS)
    slots = aggregate(
        item_seeds,
        [f"shiftright(seed & {n_bits - 1}, 6) as slot"],
        "bit_or(shiftleft(1L, int(seed & 63))) as bits",
    ).toArrow()
    seed_filter = np.zeros(n_bits // 64, np.int64)
    seed_filter[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return seed_filter


def _extract_seed_rows(
    texts: DataFrame,
    splitter: Splitter,
    masks: Masks,
    window: int,
    seed_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract each text's seeds using the ``masks`` for its ``length``, capped at ``window``."""

    def extract_partition_seeds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                yield from _generate_seed_batches(
                    batch["key"][rows], splitter(chunk), masks, window, seed_filter
                )

    key_type = texts.schema["key"].dataType.simpleString()
    seed_schema = "seed long, word long, length int, around array<long>"
    return texts.mapInArrow(extract_partition_seeds, f"key {key_type}, {seed_schema}")


def _tokenize_words(texts: pa.Array) -> Tokens:
    lowercased = pc.utf8_lower(texts)
    separated = pc.replace_substring_regex(
        lowercased,
        f"({_UNSPACED_SCRIPT_PATTERN})|{_UNICODE_PUNCTUATION_PATTERN}",
        r" \1 ",
    )
    return words(translate_bytes(separated, _PUNCTUATION_TO_SPACE))


def _tokenize_symbol_only_texts(texts: pa.Array) -> Tokens:
    return words(pc.if_else(np.diff(_tokenize_words(texts).offsets) == 0, texts, ""))


def _generate_seed_batches(
    keys: pa.Array,
    tokens: Tokens,
    masks: Masks,
    window: int,
    seed_filter: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Yield seeds with the word hashes ``around`` their first word, zero-padded at text bounds."""
    padded, starts = tokens.spaced(tokens.hashes() | 1, window)
    positions = np.flatnonzero(padded)
    rows = parent_indices(tokens.offsets)
    lengths = np.diff(tokens.offsets).clip(max=window).astype(np.int32)
    multipliers = mix64(np.arange(1, window + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    context_offsets = np.arange(1 - window, window)
    for mask in sorted(set().union(*masks.values())):
        mask_offsets = [offset for offset, flag in enumerate(mask) if flag == "1"]
        length_uses_mask = np.array(
            [mask in masks.get(length, ()) for length in range(window + 1)]
        )
        weighted_sums = sum(
            padded[offset : offset - window] * multipliers[offset]
            for offset in mask_offsets
        )[positions]
        hashes = (weighted_sums ^ weighted_sums >> 32).view(np.int64)
        indices = np.arange(len(hashes))
        if seed_filter is not None:
            slots = seed_filter.value[hashes >> 6 & len(seed_filter.value) - 1]
            indices = np.flatnonzero(slots >> (hashes & 63) & 1)
        indices = indices[
            (padded[positions[indices] + mask_offsets[-1]] != 0)
            & length_uses_mask[lengths[rows[indices]]]
        ]
        seed_rows = rows[indices]
        seed_positions = positions[indices]
        context = matrix_to_list_array(
            padded.view(np.int64)[seed_positions[:, None] + context_offsets]
        )
        yield pa.record_batch(
            [
                keys.take(seed_rows),
                hashes[indices],
                seed_positions - starts[seed_rows],
                lengths[seed_rows],
                context,
            ],
            ["key", "seed", "word", "length", "around"],
        )
