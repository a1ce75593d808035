"""Tests for license detection on modified license texts. Copyright holders are fictional."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest

from payrisk.llm import licenses, queries
from payrisk.llm.license_digests import LONG_LICENSES
from payrisk.llm.license_forms import long_license_forms
from payrisk.llm.license_texts import LICENSE_TEXTS, iter_license_variants
from payrisk.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    generate_text,
    sample,
    with_conflicting_columns,
)

# License files installed on Debian-based systems, mapped to their SPDX identifiers.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


@pytest.fixture(scope="module")
def long_texts():
    if not all((SYSTEM_LICENSE_DIR / name).exists() for name in SYSTEM_LICENSE_FILES):
        pytest.skip("this system has no copies of the common licences")
    return {
        spdx: (SYSTEM_LICENSE_DIR / name).read_text()
        for name, spdx in SYSTEM_LICENSE_FILES.items()
    }


def collect_licenses(spark, texts, catalog_df=None):
    result_df = scan_licenses(make_documents(spark, enumerate(texts)), catalog_df)
    return [(row.license_id, row.licenses) for row in sorted(result_df.collect())]


def test_each_variant_matches_only_its_own_license(spark):
    identifiers, texts = zip(*iter_license_variants())
    assert collect_licenses(spark, texts) == [
        (identifier, [identifier]) for identifier in identifiers
    ]


def test_ignores_formatting_spelling_and_holders_but_rejects_changed_terms(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    commented = textwrap.indent(textwrap.fill(mit, 23), " * ").replace("\n", "\r\n")
    respelled = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bsd_variant = (
        bsd.replace("\n1.", "\n(a)")
        .replace("\n2.", "\n *")
        .replace("HOLDER ", "OWNER ")
    )
    cases = {
        f"The MIT License (MIT)\n\nCopyright © 2031 Ada Example\n{mit.upper()}": "MIT",
        f"/*\r\n * (c) 1999-2004 Example Ltd.\r\n{commented}\r\n */": "MIT",
        respelled: "MIT",
        f"Copyright (c) <year> <owner>\nAll rights reserved.\n{bsd_variant}": "BSD-3-Clause",
        mit.replace("free of charge", "for a fee"): None,
        mit[:-30]: None,
        "This is not released under the MIT License.": None,
    }
    assert collect_licenses(spark, cases) == [
        (spdx, [spdx] if spdx else []) for spdx in cases.values()
    ]


def test_identifies_long_licenses_regardless_of_line_wrapping(spark, long_texts):
    def iter_layouts(text):
        paragraphs = "\n\n".join(textwrap.fill(part, 47) for part in text.split("\n\n"))
        yield from (
            text,
            text.upper(),
            " ".join(text.split()),
            textwrap.fill(text, 61),
            paragraphs,
        )
        yield textwrap.indent(paragraphs, "# ").replace("\n", "\r\n")
        yield textwrap.fill(text.partition("END OF TERMS AND CONDITIONS")[0], 100)

    cases = [
        (spdx, layout)
        for spdx, text in long_texts.items()
        for layout in iter_layouts(text)
    ]
    identifiers, texts = zip(*cases)
    assert collect_licenses(spark, texts) == [
        (identifier, [identifier]) for identifier in identifiers
    ]
    for identifier, forms in LONG_LICENSES.items():
        assert set(long_license_forms(long_texts[identifier])) & set(forms)


def test_detects_embedded_long_licenses_and_ignores_their_quoted_notices(
    spark, long_texts
):
    def embed_in_documents(text):
        yield f"{generate_text(1, 30)}\n{text}\n{generate_text(2, 30)}"
        yield f"#!/bin/sh\n{textwrap.indent(textwrap.fill(text, 61), '# ')}\nexit 0"

    cases = [
        (spdx, doc)
        for spdx, text in long_texts.items()
        for doc in embed_in_documents(text)
    ]
    identifiers, texts = zip(*cases)
    assert collect_licenses(spark, texts) == [
        (None, [identifier]) for identifier in identifiers
    ]


def test_lists_bundled_licenses_and_standalone_notices(spark, long_texts):
    gpl = long_texts["GPL-3.0-only"]
    mit = LICENSE_TEXTS["MIT"]
    gpl_notice = LICENSE_TEXTS["GPL-3.0-or-later"]
    gpl_new_address = gpl.replace("<https://fsf.org/>", "1 Main St,\n Boston")
    header = textwrap.indent(f"Copyright (c) 2031 Ada Example. {mit.strip()}", " * ")
    cases = {
        f"/*\n{header}\n */\nint main() {{}}": ["MIT"],
        f"Parser\n{mit}\nCodec\n{long_texts['Apache-2.0']}": ["Apache-2.0", "MIT"],
        f"{gpl}\n{gpl_new_address}": ["GPL-3.0-only"],
        f"{gpl_notice}\n{gpl}": ["GPL-3.0-only", "GPL-3.0-or-later"],
        f"Parser\n{mit.replace('free of charge', 'paid of charge')}": [],
        f"No {mit.strip()}": [],
    }
    assert gpl_new_address != gpl
    assert collect_licenses(spark, cases) == [
        (None, expected) for expected in cases.values()
    ]


@pytest.mark.parametrize("sieve_entries", [licenses.MAX_SIEVE_ENTRIES, 1])
def test_scan_matches_brute_force_for_any_sieve_size(spark, monkeypatch, sieve_entries):
    monkeypatch.setattr(licenses, "MAX_SIEVE_ENTRIES", sieve_entries)
    rng = random.Random(3)
    words = ["use", "freely", "redistribute"]
    license_texts = sorted(
        {"".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(40)}
    )
    texts = [rng.choices(words, k=rng.randint(1, 12)) for _ in range(300)]

    def find_maximal_matches(lines):
        candidates = {
            (a, b): "".join(lines[a:b])
            for a, b in combinations(range(len(lines) + 1), 2)
        }
        spans = [span for span, text in candidates.items() if text in license_texts]
        maximal_spans = (
            x for x in spans if sum(a <= x[0] and x[1] <= b for a, b in spans) == 1
        )
        return sorted({candidates[span] for span in maximal_spans})

    catalog_df = make_documents(
        spark, enumerate(license_texts), license_id=license_texts
    )
    actual = collect_licenses(spark, map("\n".join, texts), catalog_df)
    assert [row[1] for row in actual] == list(map(find_maximal_matches, texts))


def test_long_licenses_ignore_holders_and_addresses_but_reject_changed_terms(
    spark, long_texts
):
    apache = long_texts["Apache-2.0"]
    lgpl = long_texts["LGPL-3.0-only"]
    with_holder = apache.replace(
        "[yyyy] [name of copyright owner]", "2031 The Example Authors"
    )
    texts = [
        textwrap.fill(with_holder, 55),
        lgpl.replace("<https://fsf.org/>", "1 Main St,\n Boston"),
    ]
    texts += [apache.replace("irrevocable", "revocable"), lgpl[:-200]]
    assert texts[1] != lgpl and with_holder != apache
    assert [row[0] for row in collect_licenses(spark, texts)] == [
        "Apache-2.0",
        "LGPL-3.0-only",
        None,
        None,
    ]


def test_stripping_copyright_notices_preserves_adjacent_text(spark):
    mit = " ".join(LICENSE_TEXTS["MIT"].split())
    cases = {
        f"Copyright (c) 2020 Ada. {mit}": "MIT",
        f"MIT License Copyright (c) 2020 J. Doe <j@example.org> and others {mit}": "MIT",
        f"Copyright 2019 ada\nCopyright 2020 bob\n{mit}": "MIT",
        "Copyright 2020 Acme Inc. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        f"Copyright 2020 Acme Inc. No commercial use. {mit}": None,
        f"Copyright 2020 Ada\nNo commercial use\n{mit}": None,
    }
    assert [row[0] for row in collect_licenses(spark, cases)] == list(cases.values())


def test_job_matches_dictionary_lookup(spark, medium_data):
    def normalize(text):
        without_copyright = re.sub(r"(?m)^Copyright (\(c\) )?\d.*?(\. |$)", "", text)
        return "".join(
            filter(str.isalnum, without_copyright.lower().replace("licence", "license"))
        )

    id_by_text = {
        normalize(text): identifier for identifier, text in iter_license_variants()
    }
    expected = Counter()
    for doc_id, text in sample(medium_data):
        parts = map(normalize, [text, *text.split("\n\n"), *text.split("\n")])
        license_ids = tuple(
            sorted({id_by_text[part] for part in parts if part in id_by_text})
        )
        expected[
            doc_id, id_by_text.get(normalize(text)), license_ids, bool(license_ids)
        ] += 1
    assert len({row[2] for row in expected}) > 3
    assert (
        collect_multiset(queries.license_scan(spark, medium_data).drop("digest"))
        == expected
    )


def test_long_runs_of_copyright_markers_and_spaces_do_not_hang(spark):
    texts = ["©" * 200_000, "(c) 1 " * 50_000, f"Copyright{' ' * 400_000}x"]
    assert collect_licenses(spark, texts) == [(None, [])] * 3


def test_detects_notices_at_end_of_long_document(spark):
    text = f"{generate_text(1, 40_000)}\nLicensed under CC BY-NC 4.0.\n{LICENSE_TEXTS['MPL-2.0']}"
    assert collect_licenses(spark, [text]) == [(None, ["CC-BY-NC-4.0", "MPL-2.0"])]


def test_edge_case_rows_get_digest_of_normalized_text(spark):
    def compute_digest(text):
        normalized = "".join(filter(str.isalnum, (text or "").lower()))
        return hashlib.sha256(normalized.encode()).hexdigest() if normalized else None

    result_df = scan_licenses(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert collect_multiset(result_df) == Counter(
        (id_, compute_digest(text), None, (), False) for id_, text in EDGE_CASE_ROWS
    )


def test_custom_catalog_handles_ties_nulls_and_empty_input(spark):
    entries = [
        (0, "Do as you like."),
        (0, "do as you LIKE"),
        (0, None),
        (0, "..."),
        (0, "other"),
    ]
    catalog_df = with_conflicting_columns(
        make_documents(spark, entries, license_id=["b", "a", "c", "d", None])
    )

    no_match = (None, [])
    actual = collect_licenses(spark, ["Do as you like!", "", "other"], catalog_df)
    assert actual == [("a", ["a", "b"]), no_match, no_match]
    assert collect_licenses(spark, ["Do as you like!"], catalog_df.limit(0)) == [
        no_match
    ]
    assert collect_licenses(spark, []) == []


def test_job_detects_all_notices_in_sample(spark, medium_data):
    expected_ids = {
        id_
        for id_, text in sample(medium_data)
        if "icense" in text or " reserved" in text
    }
    licensed_df = queries.license_scan(spark, medium_data).where("has_license")
    assert (
        expected_ids and {row.doc_id for row in licensed_df.collect()} == expected_ids
    )
