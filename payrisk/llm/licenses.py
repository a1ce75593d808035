"""Detect licenses by joining documents to known licenses on the digest of their canonical text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from payrisk.functions.frames import aggregate, hot_join, create_small_dataframe
from payrisk.llm.corpus import document_key, make_text_udf, valid_utf8_text
from payrisk.llm.license_digests import LONG_LICENSES
from payrisk.llm.license_forms import (
    CanonicalForm,
    LicensePrefilter,
    entire_forms,
    compute_part_digests,
)
from payrisk.llm.license_texts import iter_license_variants
from payrisk.sources.scratch import materialize_with_metrics

# 2^19 digests with their identifiers take about 100 MB in a hash table.
_MAX_BROADCAST_DIGESTS = 1 << 19

# A prefilter with this many entries takes about 25 MB in each Python worker.
MAX_SIEVE_ENTRIES = 1 << 16

_FORM_TYPE = "struct<digest: string, n_bytes: long, opening: long>"
_PART_TYPE = "struct<digest: string, within: array<string>>"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in license catalog.

    Each row has a ``license_id`` and its ``text`` or, for long licenses, a ``known_form``. To add
    licenses, union it by name with a custom catalog, which may omit ``known_form``.
    """
    rows = [
        {"license_id": license_id, "text": text}
        for license_id, text in iter_license_variants()
    ]
    for license_id, forms in LONG_LICENSES.items():
        rows += [
            {"license_id": license_id, "known_form": CanonicalForm(*form)._asdict()}
            for form in forms
        ]
    return create_small_dataframe(
        spark, rows, f"license_id string, text string, known_form {_FORM_TYPE}"
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document against a ``catalog`` of license texts, by default the built-in one.

    Texts are compared by the SHA-256 ``digest`` of their canonical form, which ignores only case,
    layout, punctuation, list markers, copyright statements and equivalent spellings.
    ``license_id`` is the license matching the entire document. Only when there is no full match,
    the sorted ``licenses`` array lists those matching any span of whole lines, such as a source
    file's header comment. Notices quoted inside another license are excluded. ``has_license``
    indicates whether anything matched.

    A text with an empty canonical form, including null or empty text, has a null digest and no
    license, and such catalog entries are ignored. If entries share a digest, all are listed and the
    smallest becomes the ``license_id``. Each input row produces one output row, including
    duplicates and rows with a null id, so empty input gives empty output. Long texts are scanned
    in full. Other columns are ignored regardless of their names.
    """
    spark = docs.sparkSession
    known_forms = _known_forms(known_licenses(spark) if catalog is None else catalog)
    prefilter = spark.sparkContext.broadcast(tuple(_build_prefilter(known_forms)))
    digests = _apply_array_udf(
        lambda texts: compute_part_digests(texts, LicensePrefilter(*prefilter.value)),
        _PART_TYPE,
    )

    # Count and re-expand duplicate rows per input partition, so they don't all land in one task.
    keyed_docs = docs.select(
        document_key(), F.spark_partition_id().alias("split"), "text"
    )
    parts = keyed_docs.select(
        "key", "split", F.posexplode(digests).alias("part", "run")
    )
    joined_parts = hot_join(
        parts.select("key", "split", "part", "run.*"), known_forms, ["digest"], "left"
    )
    match_expr = "if(identifiers is null, null, struct(digest, within, identifiers))"
    sorted_union_expr = "sort_array(array_distinct(flatten({})))".format
    doc_matches = aggregate(
        joined_parts.where("part = 0 or identifiers is not null"),
        ["key", "split"],
        "count_if(part = 0) as n_rows",
        "max(if(part = 0, digest, null)) as digest",
        f"{sorted_union_expr('collect_set(if(part < 2, identifiers, null))')} as entire",
        f"collect_set({match_expr}) as matches",
    )
    outermost_ids_expr = (
        "filter(matches, x -> not arrays_overlap(x.within, matches.digest)).identifiers"
    )
    return doc_matches.selectExpr("*", "explode(sequence(1, n_rows))").selectExpr(
        "key.doc_id",
        "digest",
        "get(entire, 0) as license_id",
        f"if(size(entire) > 0, entire, {sorted_union_expr(outermost_ids_expr)}) as licenses",
        "size(matches) > 0 as has_license",
    )


def _known_forms(catalog: DataFrame) -> DataFrame:
    """Return each canonical form with its ``identifiers``, broadcast if the row count is small."""
    precomputed_form = (
        F.col("known_form") if "known_form" in catalog.columns else F.lit(None)
    )
    forms = F.array_append(
        _apply_array_udf(entire_forms, _FORM_TYPE), precomputed_form.cast(_FORM_TYPE)
    )
    license_forms = catalog.select(
        F.col("license_id").cast("string"), F.inline(forms)
    ).dropna()
    known_forms, metrics = materialize_with_metrics(
        aggregate(
            license_forms,
            CanonicalForm._fields,
            "sort_array(collect_set(license_id)) as identifiers",
        ),
        "license-digests",
        n_digests="count(*)",
    )
    return (
        F.broadcast(known_forms)
        if metrics["n_digests"] <= _MAX_BROADCAST_DIGESTS
        else known_forms
    )


def _build_prefilter(known_forms: DataFrame) -> LicensePrefilter:
    """Build the most selective prefilter that fits within ``MAX_SIEVE_ENTRIES``.

    Selectivity does not affect scan results. The coarsest fallback stores only the distinct
    lengths, of which there are fewer than sqrt(2 B) for B bytes of license text.
    """
    for n_slots in (1 << 32, 1 << 8, 1 << 4, 1):
        digest_slot_expr = f"bigint(conv(left(digest, 8), 16, 10)) % {n_slots}"
        slots = known_forms.selectExpr(
            f"opening % {n_slots}", "n_bytes", digest_slot_expr
        ).distinct()
        entries = slots.take(MAX_SIEVE_ENTRIES + 1) if n_slots > 1 else slots.collect()
        if len(entries) <= MAX_SIEVE_ENTRIES:
            break
    sizes_by_prefix = defaultdict(set)
    for prefix_slot, n_bytes, _ in entries:
        sizes_by_prefix[prefix_slot].add(n_bytes)
    return LicensePrefilter(
        n_slots, dict(sizes_by_prefix), {digest_slot for _, _, digest_slot in entries}
    )


def _apply_array_udf(
    func: Callable[[pa.Array], list[list[tuple]]], element_type: str
) -> Column:
    """Apply ``func`` to the text column as a UDF that returns an array of ``element_type``."""
    return_type = f"array<{element_type}>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_text_udf(lambda texts: pa.array(func(texts), arrow_type), return_type)(
        valid_utf8_text()
    )
