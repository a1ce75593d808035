"""Encode texts as token ids using a ``tokenizers`` file, caching each distinct word per task."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from payrisk.llm.arrays import to_list_array, lengths_to_offsets
from payrisk.llm.texts import words

# Normalizer and pre-tokenizer steps that lower-case, drop whitespace and split letters from
# punctuation. Word-by-word encoding is only known to match whole-text encoding for this pipeline.
_WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PUNCTUATION = '!"#$%&()*+,./:;=?@'
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LOWER_CASE_WORD = re.compile(f"[{_LATIN_LETTERS.lower()}]+")
_MAX_CACHE_SIZE = 1 << 20


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` on full texts."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._spellings = {
            ord(letter): self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in (_LATIN_LETTERS if self._wordwise else "")
        }
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._wordwise:
            return _to_id_lists(map(self._ids, texts.to_numpy(zero_copy_only=False)))
        tokens = words(texts)
        return _concat_lists(
            self._word_ids(tokens.vocabulary).take(tokens.ids), tokens.offsets
        )

    def _word_ids(self, vocabulary: pa.Array) -> pa.ListArray:
        """Encode each word, looking up ``Word,`` as ``word`` and ``,`` to improve cache hits."""
        stems = pc.ascii_rtrim(vocabulary, _PUNCTUATION)
        is_latin = pc.match_substring_regex(stems, f"^[{_LATIN_LETTERS}]+$")
        base_words = pc.if_else(is_latin, pc.utf8_lower(stems), vocabulary)
        suffixes = pc.if_else(is_latin, pc.utf8_ltrim(vocabulary, _LATIN_LETTERS), "")
        interleaved_idx = np.arange(2 * len(vocabulary)).reshape(2, -1).T.ravel()
        part_ids = self._remembered(pa.concat_arrays([base_words, suffixes])).take(
            interleaved_idx
        )
        return _concat_lists(part_ids, 2 * np.arange(len(vocabulary) + 1))

    def _remembered(self, parts: pa.Array) -> pa.ListArray:
        if len(self._known) > _MAX_CACHE_SIZE:
            self._forget()
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, parts]).dictionary_encode()
        cache_misses = encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        self._known = encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, _to_id_lists(map(self._part_ids, cache_misses))]
        )
        return self._known_ids.take(encoded.indices[n_cached:])

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), _to_id_lists([])

    def _part_ids(self, part: str) -> list[int]:
        """Encode one word part.

        Lower-case Latin words only need the byte-level mapping, so they go directly to the model.
        """
        if not _LOWER_CASE_WORD.fullmatch(part):
            return self._ids(part)
        byte_level_text = part if part.isascii() else part.translate(self._spellings)
        return [token.id for token in self._model.tokenize(byte_level_text)]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _is_wordwise(config: dict) -> bool:
    steps = [
        *(config["normalizer"] or {}).get("normalizers", ()),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", ()),
    ]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return steps == _WORDWISE_STEPS and all(
        "<" in x and x.split() == [x] for x in added_tokens
    )


def _to_id_lists(encoded: Iterable[list[int]]) -> pa.ListArray:
    lengths = []

    def record_length(ids: list[int]) -> list[int]:
        lengths.append(len(ids))
        return ids

    ids = np.fromiter(chain.from_iterable(map(record_length, encoded)), np.uint32)
    return to_list_array(ids, lengths_to_offsets(np.array(lengths, np.int64)))


def _concat_lists(parts: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(parts.offsets.take(offsets), parts.values)
