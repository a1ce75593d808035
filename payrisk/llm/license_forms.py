"""Canonicalize and hash licence texts for comparison."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Maps variant spellings and equivalent licence terms to their canonical form.
SPELLING_VARIANTS = {
    b"acknowledgement": b"acknowledgment",
    b"analyse": b"analyze",
    b"authoris": b"authoriz",
    b"behaviour": b"behavior",
    b"catalogue": b"catalog",
    b"centre": b"center",
    b"favour": b"favor",
    b"fulfilment": b"fulfillment",
    b"https": b"http",
    b"judgement": b"judgment",
    b"labour": b"labor",
    b"licenc": b"licens",
    b"offence": b"offense",
    b"organis": b"organiz",
    b"owner": b"holder",
    b"programme": b"program",
    b"recognis": b"recogniz",
    b"utilis": b"utiliz",
    b"whilst": b"while",
    b"&": b"and",
}

# Words that start a licence or notice, and lowercase words allowed in a copyright holder's name.
_OPENING_WORDS_PATTERN = (
    "distributed|everyone|licen[cs]ed|permission|redistribution|released|spdx|this"
)
_HOLDER_WORDS_PATTERN = "affiliates|al|and|authors?|by|contributors|de|et|for|its|name|of|others|the|van|year"

# A copyright notice spans names, years and addresses up to the start of a licence, regardless of
# line wrapping. Any other notice must start a line, and stops at the end of its sentence or line.
_COPYRIGHT_SIGN_PATTERN = (
    r"(?i:copyright\s*+(?:\(c\)|©|(?=[\[<{\d]))|©|\(c\)\s*+(?=\d))"
)
_HOLDER_PART_PATTERN = (
    r"(?><[^<>]{0,80}>|\[[^\[\]]{0,80}\]|\{[^{}]{0,80}\}"
    rf"|(?:[^\sa-z]|\S{{0,80}}[@/]|(?:{_HOLDER_WORDS_PATTERN})\b)\S{{0,80}}+(?!\S))"
)
_RIGHTS_RESERVED_PATTERN = r"(?i:\s++all\s++rights\s++reserved\.?)"
_COPYRIGHT_NOTICE_PATTERN = re.compile(
    rf"{_COPYRIGHT_SIGN_PATTERN}(?:\s*+{_HOLDER_PART_PATTERN}){{0,40}}?{_RIGHTS_RESERVED_PATTERN}?(?=\s++(?i:{_OPENING_WORDS_PATTERN})\b)"
    rf"|(?<=\n){_COPYRIGHT_SIGN_PATTERN}.*?(?:(?<!\b[A-Z])\.(?=[ \t]+[A-Z])|(?=\n)|\Z)".encode()
)
_COMMENT_MARKER_PATTERN = re.compile(rb"\n[ \t/*#;%!>-]++|\n<!--[ \t]*+")
_LIST_MARKER_PATTERN = re.compile(rb"(version\s+\d+)|(\s)\(?(?:\d\d?|[a-z])[.)](?!\S)")

# An embedded licence starts and ends at a line break. A form feed marks a removed copyright notice.
_LINE_BREAKS = b"\n\f"
_ASCII_STRIP_BYTES = bytes(
    b for b in range(128) if not chr(b).isalnum() and b not in _LINE_BREAKS
)
_UNICODE_STRIP_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"

# Matches the boundary between a long licence's terms and the appendix on how to apply it.
_APPENDIX_PATTERN = re.compile(
    r"(?m)^\s*(?:END OF TERMS AND CONDITIONS|(?=ADDENDUM:|(?i:exhibit a) -))"
)

_PREFIX_BYTES = 16


class CanonicalForm(NamedTuple):
    """A canonical text's SHA-256, size and prefix CRC-32 (0 if it is shorter than the prefix)."""

    digest: str
    n_bytes: int
    opening: int


class LicensePrefilter(NamedTuple):
    """Selects candidate line ranges that may match a known licence.

    ``sizes`` maps prefix checksums to known sizes, and ``digests`` holds the first 32 bits of the
    known digests. Checksums and digests are stored modulo ``n_slots``. Fewer slots cause more false
    positives but no false negatives.
    """

    n_slots: int
    sizes: dict[int, set[int]]
    digests: set[int]

    def runs(self, form: bytes) -> Iterator[tuple[int, int, str]]:
        """Yield the first line, last line and digest of each range that passes the prefilter."""
        start_lines, end_lines, offset = {}, {}, 0
        for line_number, line in enumerate(form.split(b"\n")):
            for segment in line.split():
                start_lines[offset] = end_lines[offset + len(segment)] = line_number
                offset += len(segment)
        content = form.translate(None, _LINE_BREAKS)
        short_sizes = self.sizes.get(0, ())
        for start, first_line in start_lines.items():
            slot = (
                _prefix_checksum(content[start : start + _PREFIX_BYTES]) % self.n_slots
            )
            for size in (*self.sizes.get(slot, ()), *short_sizes):
                if start + size in end_lines:
                    digest = hashlib.sha256(content[start : start + size]).hexdigest()
                    if int(digest[:8], 16) % self.n_slots in self.digests:
                        yield first_line, end_lines[start + size], digest


def entire_forms(texts: pa.Array) -> list[list[CanonicalForm]]:
    """Return the two canonical forms of each full text, omitting any that are empty.

    Both forms normalize case, whitespace, punctuation and ``SPELLING_VARIANTS``. The first also
    strips copyright notices and list markers.
    """
    return [
        list(filter(None, map(_to_canonical_form, forms)))
        for forms in _canonicalize_texts(texts)
    ]


def long_license_forms(text: str) -> list[CanonicalForm]:
    """Return the canonical forms of a long licence, with and without its appendix."""
    appendix = _APPENDIX_PATTERN.search(text)
    variants = [
        text[:end] for end in (len(text), *(appendix.span() if appendix else ()))
    ]
    return sorted(
        {form for forms in entire_forms(pa.array(variants)) for form in forms}
    )


def compute_part_digests(
    texts: pa.Array, prefilter: LicensePrefilter
) -> list[list[tuple[str | None, tuple[str, ...]]]]:
    """Return the digests of each text's two full forms, then those of its candidate line ranges.

    Each is paired with the digests of the longer ranges enclosing it. An empty form has no digest.
    """
    return [_parts(forms, prefilter) for forms in _canonicalize_texts(texts)]


def _canonicalize_texts(texts: pa.Array) -> Iterator[tuple[bytes, bytes]]:
    """Return both canonical forms of each text, with line numbers aligned between them."""
    raw_texts = texts.cast(pa.binary()).to_pylist()
    without_notices = pa.array(map(_strip_copyright_notices, raw_texts), pa.string())
    return zip(
        _strip_non_alphanumeric(without_notices, without_list_marks=True),
        _strip_non_alphanumeric(texts, without_list_marks=False),
    )


def _strip_copyright_notices(text: bytes) -> bytes:
    lowercase_text, text = text.lower(), b"\n" + text
    if any(
        marker in lowercase_text
        for marker in (b"copyright", b"(c)", "©".encode(), b"version")
    ):
        uncommented = _COMMENT_MARKER_PATTERN.sub(b"\n", text)
        text = _COPYRIGHT_NOTICE_PATTERN.sub(
            lambda notice: b"\f" + b"\n" * notice[0].count(b"\n"), uncommented
        )
    return b"\f" + text[1:]


def _strip_non_alphanumeric(texts: pa.Array, without_list_marks: bool) -> list[bytes]:
    """Normalize each text's case and spelling, keeping only letters, digits and line breaks."""
    normalized_texts = []
    for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist():
        text = _LIST_MARKER_PATTERN.sub(rb"\1\2", text) if without_list_marks else text
        for variant, canonical in SPELLING_VARIANTS.items():
            text = text.replace(variant, canonical)
        normalized_texts.append(text.translate(None, _ASCII_STRIP_BYTES))
    stripped_texts = pc.replace_substring_regex(
        pa.array(normalized_texts, pa.string()), _UNICODE_STRIP_PATTERN, ""
    )
    return stripped_texts.cast(pa.binary()).to_pylist()


def _prefix_checksum(content: bytes) -> int:
    return zlib.crc32(content[:_PREFIX_BYTES]) if len(content) >= _PREFIX_BYTES else 0


def _to_canonical_form(form: bytes) -> CanonicalForm | None:
    if not (content := form.translate(None, _LINE_BREAKS)):
        return None
    return CanonicalForm(
        hashlib.sha256(content).hexdigest(), len(content), _prefix_checksum(content)
    )


def _parts(
    forms: tuple[bytes, bytes], prefilter: LicensePrefilter
) -> list[tuple[str | None, tuple[str, ...]]]:
    candidates = {candidate for form in forms for candidate in prefilter.runs(form)}
    parts, active_ranges = set(), []
    for first_line, last_line, digest in sorted(
        candidates, key=lambda candidate: (candidate[0], -candidate[1])
    ):
        active_ranges = [
            (start, end, active_digest)
            for start, end, active_digest in active_ranges
            if end >= first_line
        ]
        enclosing_digests = {
            x
            for start, end, x in active_ranges
            if end >= last_line and (start, end) != (first_line, last_line)
        }
        parts.add((digest, tuple(sorted(enclosing_digests))))
        active_ranges.append((first_line, last_line, digest))
    return [
        *((form and form.digest, ()) for form in map(_to_canonical_form, forms)),
        *sorted(parts),
    ]
