"""Language-agnostic, document-level features for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from payrisk.llm.arrays import parent_indices, run_offsets, segment_sums
from payrisk.llm.texts import byte_lengths, split_lines, text_bytes, words

# Non-ASCII bytes count as lower-case letters. Unlisted bytes count as symbols.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "stops": b".,;:?'\"-()",
    "exclamations": b"!",
    "bars": b"|",
}
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHARACTER_CLASSES.values()) if byte in chars),
        len(_CHARACTER_CLASSES),
    )
    for byte in range(256)
)

STATISTICS = (
    *_CHARACTER_CLASSES,
    "symbols",
    "short_words",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
    "log_words",
    "log_word_length",
    "log_line_words",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` per text: ratios in [0, 1], then log features. All 0 for empty text."""
    data, offsets = text_bytes(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    flat_idx = parent_indices(offsets) * n_classes + np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    class_counts = np.bincount(flat_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    tokens, lines = words(texts), split_lines(texts)
    n_words = np.diff(tokens.offsets)
    n_lines = np.diff(lines.offsets)
    word_lengths = byte_lengths(tokens.vocabulary)[tokens.ids]
    prev_ids = np.roll(tokens.ids, 1).astype(np.int64)
    prev_ids[tokens.offsets[:-1][n_words > 0]] = len(tokens.vocabulary)
    n_distinct, max_counts = _distinct_and_max_counts(tokens.ids, tokens.offsets)
    word_counts = [
        segment_sums((word_lengths >= 2) & (word_lengths <= 3), tokens.offsets),
        n_words - n_distinct,
        np.maximum(max_counts - 1, 0),
        segment_sums(prev_ids == tokens.ids, tokens.offsets),
        n_words
        - _distinct_and_max_counts(
            prev_ids * len(tokens.vocabulary) + tokens.ids, tokens.offsets
        )[0],
    ]
    return np.column_stack(
        [
            class_counts / np.maximum(np.diff(offsets), 1)[:, None],
            np.transpose(word_counts) / np.maximum(n_words, 1)[:, None],
            (n_lines - _distinct_and_max_counts(lines.ids, lines.offsets)[0])
            / np.maximum(n_lines, 1),
            np.log1p(n_words),
            np.log1p(
                segment_sums(word_lengths, tokens.offsets) / np.maximum(n_words, 1)
            ),
            np.log1p(n_words / np.maximum(n_lines, 1)),
        ]
    )


def _distinct_and_max_counts(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct ids and the highest id frequency for each text."""
    rows = parent_indices(offsets)
    runs = run_offsets(np.sort(rows * (int(ids.max(initial=0)) + 1) + ids))
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_counts, rows[runs[:-1]], np.diff(runs))
    return np.diff(np.searchsorted(runs, offsets)), max_counts
