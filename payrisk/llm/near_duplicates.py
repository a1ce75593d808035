"""Group near-duplicates using MinHash LSH, sequential Bayesian pruning and exact verification.

Identical shingle sets are deduplicated first, and pairs within a bucket are never enumerated. Each
set is compared with the leader of each of its buckets, which connects a near-duplicate group in
linear time. If a bucket still spans multiple components, its outliers (members outside the largest
component) are compared with its other members in tiles of bounded size, unless they share too few
shingles to meet the threshold. Bucket sizes are not capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.expressions import inline_rows
from payrisk.functions.frames import aggregate, hot_join
from payrisk.llm.arrays import to_list_array
from payrisk.llm.corpus import (
    document_key,
    with_document_key,
    make_text_udf,
    text_or_empty,
)
from payrisk.llm.minhash import SKETCH_SCHEMA, MinHash
from payrisk.llm.tiles import find_tile_links
from payrisk.operators.graph.components import propagate_min_labels
from payrisk.operators.graph.vertices import symmetrize_arcs
from payrisk.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Each side of a tile has about ``tile_rows`` rows; this many bytes of text count as one extra row.
_BYTES_PER_ROW = 8192
_SKETCH_CHUNK_BYTES = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash | None = None, tile_rows: int = 512
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``
    (whether the document has that id).

    Words are split on ASCII whitespace and ASCII-lowercased. Two documents are linked if their full
    shingle sets meet the similarity threshold of ``minhash``, and groups are the connected
    components. There are no false positive links; a true link is missed with roughly the configured
    miss probability.

    A text shorter than the shingle size produces one shingle. Null, empty or blank text has none
    and forms its own group. Links depend only on text: duplicate rows get the same result, and a
    row with a null id still joins its group, whose ``component_id`` is null if no member has an id.
    Other columns are ignored regardless of their names, and empty input gives empty output.
    """
    groups = _assign_groups(docs, minhash or MinHash(), tile_rows)
    return groups.selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id as component_id",
        "key.doc_id <=> first.doc_id as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, tile_rows: int = 512
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by the smallest text hash.
    """
    groups = _assign_groups(docs, minhash or MinHash(), tile_rows)
    key_flags = aggregate(
        groups, ["key"], "bool_or(key = first) as stays", "count(*) > 1 as repeated"
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_flags.where("repeated or not stays"),
        "exceptions",
        n_repeated="count_if(stays)",
    )
    # Duplicate keys grow with the corpus, so use a shuffle hash join, which avoids sorting text.
    deduplicated = hot_join(
        with_document_key(docs),
        duplicate_keys.hint("shuffle_hash"),
        ["key"],
        "left_anti",
    )
    if metrics["n_repeated"]:
        exact_duplicates = hot_join(
            with_document_key(docs), duplicate_keys.where("stays"), ["key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _assign_groups(docs: DataFrame, minhash: MinHash, tile_rows: int) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its group representative's key as ``first``."""

    def compute_groups() -> DataFrame:
        texts = docs.select(document_key(), text_or_empty())
        sketch_udf = make_text_udf(minhash.sketch, SKETCH_SCHEMA, _SKETCH_CHUNK_BYTES)
        sketched_docs = texts.select("key", sketch_udf("text").alias("sketch"))
        sketches = materialize(sketched_docs.select("key", "sketch.*"), "sketches")
        shingle_sets = materialize(
            aggregate(
                sketches.where("n_shingles > 0"),
                ["digest"],
                "min(struct(key.doc_id is null as unnamed, key)) as first",
                "first(n_shingles) as n_shingles",
                "first(buckets) as buckets",
                "first(signature) as signature",
            ).withColumn("id", F.monotonically_increasing_id()),
            "sets",
        )
        members = _with_component_labels(
            shingle_sets, _find_components(shingle_sets, texts, minhash, tile_rows)
        )
        representatives = aggregate(members, ["component"], "min(first).key as first")
        digest_groups = hot_join(
            members.select("digest", "component"), representatives, ["component"]
        )
        return hot_join(sketches, digest_groups, ["digest"], "left").selectExpr(
            "key", "n_shingles", "coalesce(first, key) as first"
        )

    return materialize_with_cleanup(
        docs.sparkSession, "near-duplicates", compute_groups
    )


def _find_components(
    shingle_sets: DataFrame, texts: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Return the ``id`` and connected component ``label`` of each set linked to another set."""
    candidates = _find_candidates(shingle_sets, texts)
    members = candidates.selectExpr(
        "id", "centrality", "cost", "n_shingles", "explode(shared) as bucket"
    )
    leaders = aggregate(members, ["bucket"], "max(struct(centrality, id)).id as leader")
    followers = materialize(
        hot_join(members.drop("centrality"), leaders, ["bucket"]).where("id <> leader"),
        "followers",
    )

    def find_links(tiles: DataFrame, labeled_sets: DataFrame) -> DataFrame:
        payloads = labeled_sets.select(
            "id", "component", "buckets", "signature", "text"
        )
        grouped_tiles = hot_join(tiles, payloads, ["id"]).groupBy(
            "left_block", "right_block"
        )
        return grouped_tiles.applyInArrow(
            lambda tile: find_tile_links(tile, minhash), "src long, dst long"
        )

    singletons = candidates.withColumn("component", F.col("id"))
    leader_links = materialize(
        find_links(_build_leader_tiles(followers, tile_rows), singletons), "links"
    )
    labels = propagate_min_labels(symmetrize_arcs(leader_links), symmetric=True)

    linkable_members, metrics = materialize_with_metrics(
        _filter_linkable_members(
            _find_multi_component_buckets(_with_component_labels(followers, labels)),
            candidates,
            minhash,
        ),
        "unsettled",
        n_strays="count_if(stray)",
    )
    if not metrics["n_strays"]:
        return labels
    outlier_links = find_links(
        _stray_tiles(linkable_members, tile_rows),
        _with_component_labels(candidates, labels),
    )
    new_links, metrics = materialize_with_metrics(
        outlier_links, "links", n_links="count(*)"
    )
    if not metrics["n_links"]:
        return labels
    return propagate_min_labels(
        symmetrize_arcs(new_links.union(labels.select("id", "label"))), symmetric=True
    )


def _find_candidates(shingle_sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the sets that have ``shared`` LSH buckets, each joined to one of its texts.

    ``centrality`` counts bucket collisions. It is highest for a group's original document, which
    collides with the most copies.
    """
    members = shingle_sets.selectExpr("id", "explode(buckets) as bucket")
    bucket_sizes = aggregate(members, ["bucket"], "count(*) as size").where("size > 1")
    collisions = aggregate(
        hot_join(members, bucket_sizes, ["bucket"]),
        ["id"],
        "collect_list(bucket) as shared",
        "sum(size - 1) as centrality",
    )
    candidate_sets = shingle_sets.join(collisions, "id").withColumn(
        "key", F.col("first.key")
    )
    candidates = (
        hot_join(texts, candidate_sets, ["key"])
        .dropDuplicates(["id"])
        .drop("key", "first", "digest")
    )
    cost = F.expr(f"1 + octet_length(text) div {_BYTES_PER_ROW}")
    return materialize(candidates.withColumn("cost", cost), "candidates")


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "id", "left").withColumn(
        "component", F.coalesce("label", "id")
    )


def _salt_into_blocks(df: DataFrame, group_col: str, tile_rows: int) -> DataFrame:
    """Add a salted ``block`` key, with each group's salt count proportional to its ``cost``."""
    salt_counts = aggregate(
        df, [group_col], f"ceil(sum(cost) / {tile_rows}) as n_salts"
    )
    block = F.expr(f"xxhash64({group_col}, pmod(xxhash64(id), n_salts))")
    return hot_join(df, salt_counts, [group_col]).withColumn("block", block)


def _build_leader_tiles(followers: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles with a leader on the left and one block of its followers on the right."""
    blocks = _salt_into_blocks(
        followers.select("leader", "id", "cost").distinct(), "leader", tile_rows
    )
    sides = inline_rows(
        [{"on_left": "true", "id": "leader"}, {"on_left": "false", "id": "id"}]
    )
    return blocks.selectExpr(
        "~block as left_block", "block as right_block", sides
    ).distinct()


def _find_multi_component_buckets(followers: DataFrame) -> DataFrame:
    """Return the followers in buckets that span multiple components.

    ``stray`` flags the outliers: those outside the bucket's largest component.
    """
    component_stats = aggregate(
        followers,
        ["bucket", "component"],
        "count(*) as size",
        "min(n_shingles) as smallest_set",
    )
    mixed_buckets = aggregate(
        component_stats,
        ["bucket"],
        "max(struct(size, component)).component as largest",
        "sum(size) as size",
        "min(smallest_set) as smallest_set",
        "count(*) as n_components",
    ).where("n_components > 1")
    members = hot_join(followers, mixed_buckets, ["bucket"]).drop(
        "leader", "label", "n_components"
    )
    return materialize(
        members.selectExpr("*", "component <> largest as stray"), "mixed-buckets"
    )


def _filter_linkable_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that share enough shingles with all other components combined.

    That count is an upper bound on the intersection with any one of their sets, so no links are
    lost. This prunes texts that add unique words to a common template, which would otherwise
    dominate the tiles.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = minhash.hashed_sets(texts)
        return to_list_array(hashes.view(np.int64), offsets)

    shingles = materialize(
        candidates.join(members.select("id", "component").distinct(), "id").select(
            "id",
            "component",
            F.explode(make_text_udf(hash_shingles, "array<long>")("text")).alias(
                "hash"
            ),
        ),
        "shingles",
    )
    shingle_flags = aggregate(
        shingles, ["hash"], "min(component) < max(component) as crosses"
    )
    overlap_bounds = aggregate(
        hot_join(shingles, shingle_flags.where("crosses"), ["hash"]),
        ["id"],
        "count(*) as most_common",
    )
    min_union_size = F.expr("n_shingles + greatest(smallest_set - most_common, 0)")
    return members.join(overlap_bounds, "id").where(
        minhash.reached(F.col("most_common"), min_union_size)
    )


def _stray_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles covering every pair within a bucket that includes at least one outlier.

    Each set is assigned to a single block, keyed by the dominant component of its largest bucket.
    All outliers around one group therefore share a few full blocks, and a small number of block
    pairs covers all bands.
    """
    blocking_key_expr = (
        "xxhash64(max_by(struct(largest, stray), struct(size, bucket))) as home"
    )
    blocking_keys = aggregate(members, ["id", "cost"], blocking_key_expr)
    blocks = materialize(
        _salt_into_blocks(blocking_keys, "home", tile_rows).select("id", "block"),
        "blocks",
    )

    bucket_blocks = aggregate(
        members.join(blocks, "id"), ["bucket", "block"], "bool_or(stray) as stray"
    )
    outlier_blocks = bucket_blocks.where("stray").selectExpr("bucket", "block as other")
    block_pairs = hot_join(bucket_blocks, outlier_blocks, ["bucket"]).selectExpr(
        "least(block, other) as left_block", "greatest(block, other) as right_block"
    )
    sides = inline_rows(
        [
            {"on_left": "true", "block": "left_block"},
            {"on_left": "false", "block": "right_block"},
        ]
    )
    return hot_join(
        block_pairs.distinct().selectExpr("*", sides), blocks, ["block"]
    ).drop("block")
