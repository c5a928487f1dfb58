"""Near-duplicate document clustering with MinHash LSH.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no later work.
2. Each node is assigned to one bucket per signature band and compared only with that bucket's centre. This
   gives a star graph, linear in the bucket size. Edges are verified on the full shingle sets and merged into
   connected components.
3. A star graph misses similar pairs in which neither member matches the centre. Buckets that still contain
   multiple components are therefore resolved exactly, using further star graphs within bounded-size blocks.

Bucket sizes are not capped. A similar pair is missed only if its sets share no band. With the default 32 bands
of 5 rows, the false negative rate is 3 in a million at a similarity of exactly 0.8, and 1 in 10**8 at 0.85.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tiffin.llm.arrays import to_blobs
from tiffin.llm.frames import (
    Fields,
    broadcast_if_small,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from tiffin.llm.minhash import ShingleSets, is_similar, find_spanning_edges
from tiffin.operators.graph import connected_components
from tiffin.operators.grouping import summarize
from tiffin.operators.joins import lookup_join
from tiffin.session import apply_required_settings
from tiffin.storage.scratch import cached, materialize

PersistFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for shingling, the similarity threshold and LSH candidate generation.

    ``block_shingles`` bounds task memory during exact bucket resolution and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 500_000


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased; a text shorter than the shingle size yields one
    shingle. ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Null or empty texts never match. Rows with duplicate ids are evaluated independently
    by text. A row with a null id is matched as usual, but is kept only if every id in its group is null.
    """
    return _assign_groups(docs, similarity).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, plus all rows without words.

    If several rows tie on that id, exactly one is kept. Only the keys of the rows to drop are joined to the
    documents, which avoids shuffling the text as long as those keys are small enough to broadcast.
    """
    key_stats = summarize(
        _assign_groups(docs, similarity).where("n_shingles > 0"),
        ["doc_id", "text_hash"],
        stays="every(doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash)",
        copies="count(*)",
    )
    verdict_col = unique_column_name(docs, "verdict")
    duplicate_keys = materialize(key_stats.where("NOT stays OR copies > 1"), "verdicts")
    unique_docs = _join_to_documents(docs, duplicate_keys, verdict_col, "left_anti")
    retained_keys = duplicate_keys.where("stays")
    if retained_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        _join_to_documents(docs, retained_keys, verdict_col, "inner")
        .dropDuplicates([verdict_col])
        .drop(verdict_col)
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and group representative key (``keeper``)."""
    apply_required_settings(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketch_udf = make_text_udf(
        partial(_compute_sketch, similarity),
        "n_shingles long, digest binary, buckets array<long>",
    )
    sketches = with_struct_fields(
        docs.withColumn("text_hash", _text_hash()), sketch_udf("text")
    )
    sketches = materialize(sketches.drop("text"), "sketches")
    row_key_expr = "named_struct('nameless', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', text_hash)"
    nodes = summarize(
        sketches.where("n_shingles > 0"),
        ["digest"],
        keeper=f"min({row_key_expr})",
        copies="count(*)",
        size="first(n_shingles)",
        buckets="first(buckets)",
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    with ExitStack() as cache_stack:
        representatives = _select_representatives(
            docs,
            nodes,
            similarity,
            hold=lambda df: cache_stack.enter_context(cached(df)),
        )
        representatives = materialize(representatives, "keepers")
    return sketches.join(
        broadcast_if_small(representatives), "digest", "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        f"coalesce(keeper, {row_key_expr}) AS keeper",
    )


def _select_representatives(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, hold: PersistFn
) -> DataFrame:
    """Return ``digest`` and the group representative (``keeper``) for nodes with exact or near duplicates.

    Results that are expensive to recompute or feed many query plans are materialized. The rest are only cached,
    using ``hold``.
    """
    members = materialize(_find_bucket_members(nodes, hold), "members")
    sets = _compute_shingle_sets(
        docs,
        hold(nodes.select("node", "keeper").join(members, "node", "left_semi")),
        similarity,
    )
    components = materialize(
        connected_components(_verify_star_edges(members, sets, similarity)),
        "components",
    )
    unresolved_members = _find_unresolved_members(
        members, sets, components, similarity, hold
    )
    merged_components = connected_components(
        _remaining_links(unresolved_members, sets, similarity)
    )
    duplicate_nodes = hold(
        nodes.join(broadcast_if_small(components), "node", "left")
        .join(
            merged_components.toDF("part", "whole"),
            expr("coalesce(component, node) = part"),
            "left",
        )
        .where("copies > 1 OR coalesce(whole, component) IS NOT NULL")
        .selectExpr("digest", "keeper", "coalesce(whole, component, node) AS component")
    )
    representatives = summarize(duplicate_nodes, ["component"], keeper="min(keeper)")
    return lookup_join(
        duplicate_nodes.drop("keeper"), representatives, ["component"]
    ).drop("component")


def _find_bucket_members(nodes: DataFrame, hold: PersistFn) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``centre`` for buckets with more than one node.

    The centre is the member with the most collisions across all of its buckets. This tends to be the original
    of a set of edited copies, so its star graph finds most matches. It is also the same in most bands, so the
    star graphs share their edges.
    """
    members = nodes.selectExpr("explode(buckets) AS bucket", "node", "size")
    shared_buckets = summarize(members, ["bucket"], others="count(*) - 1").where(
        "others > 0"
    )
    members = members.join(broadcast_if_small(hold(shared_buckets)), "bucket")
    members = hold(
        members.selectExpr(
            "bucket", "node", "size", "sum(others) OVER (PARTITION BY node) AS met"
        )
    )
    return lookup_join(
        members.drop("met"),
        summarize(members, ["bucket"], centre="max(struct(met, node)).node"),
        ["bucket"],
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and its packed ``shingles``, recomputed from the text for the given nodes only."""
    node_keys = nodes.select("node", "keeper.doc_id", "keeper.text_hash")
    pack_udf = make_text_udf(partial(_pack_shingles, similarity), "shingles binary")
    texts = _join_to_documents(docs, node_keys, "wanted", "inner").select(
        "wanted.node", "text"
    )
    return materialize(
        with_struct_fields(texts.dropDuplicates(["node"]), pack_udf("text")).drop(
            "text"
        ),
        "sets",
    )


def _verify_star_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    edges = members.where("node != centre").select("node", "centre").distinct()
    candidate_pairs = edges.join(sets, "node").join(
        sets.toDF("centre", "centre_shingles"), "centre"
    )
    compare_udf = make_text_udf(
        partial(_compare_shingle_sets, similarity), "similar boolean"
    )
    verified_pairs = candidate_pairs.where(
        compare_udf("shingles", "centre_shingles")["similar"]
    )
    return verified_pairs.selectExpr("node AS source", "centre AS target")


def _find_unresolved_members(
    members: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    hold: PersistFn,
) -> DataFrame:
    """Return the members, with their ``component``, that could still match another component in their bucket.

    The centre is excluded because it has already been compared with every member. A member is also pruned if it
    cannot reach the threshold because too many of its shingles, and of any candidate's, are unique to one set.
    This eliminates large buckets of documents that share only a template or boilerplate.
    """
    members = members.where("node != centre").join(
        broadcast_if_small(components), "node", "left"
    )
    members = members.selectExpr(
        "bucket", "node", "size", "coalesce(component, node) AS component"
    )
    unresolved_buckets = summarize(
        members, ["bucket"], mixed="min(component) < max(component)"
    ).where("mixed")
    members = hold(lookup_join(members, unresolved_buckets, ["bucket"], "left_semi"))

    sets = sets.join(broadcast_if_small(members.select("node")), "node", "left_semi")
    unpack_udf = make_text_udf(_unpack_shingles, "hashes array<long>")
    shingles = sets.select(
        "node", explode(unpack_udf("shingles")["hashes"]).alias("shingle")
    )
    unshared_shingles = summarize(
        shingles, ["shingle"], node="min(node)", owners="count(*)"
    ).where("owners = 1")
    members = members.join(
        summarize(unshared_shingles, ["node"], unshared="count(*)"), "node", "left"
    )
    members = hold(members.fillna({"unshared": 0}))
    members_with_bounds = lookup_join(
        members, summarize(members, ["bucket"], fewest="min(unshared)"), ["bucket"]
    )
    return members_with_bounds.where(
        f"100 * (size - unshared) >= {similarity.percent} * (size + fewest)"
    )


def _remaining_links(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components that share a bucket.

    Each bucket is partitioned into blocks. Blocks of the largest component get negative ids and are never
    compared with each other, so the cost is linear for a skewed bucket with one huge component and a few
    outliers. These blocks are sized to match the other components combined, which spreads the largest
    component across many tasks and at most doubles the shuffle volume.
    """
    component_sizes = summarize(members, ["bucket", "component"], shingles="sum(size)")
    outlier_size_expr = "(sum(shingles) - max(shingles))"
    max_block_size = similarity.block_shingles
    block_layout = summarize(
        component_sizes,
        ["bucket"],
        main="max(struct(shingles, component)).component",
        inner=f"ceil(max(shingles) / least(greatest({outlier_size_expr}, {max_block_size} / 20), {max_block_size}))",
        outer=f"ceil({outlier_size_expr} / {max_block_size})",
    )
    block_pairs = (
        lookup_join(members, block_layout.where("outer > 0"), ["bucket"], "inner")
        .join(sets, "node")
        .withColumn(
            "block",
            expr(
                "if(component = main, -1 - pmod(hash(node), inner), pmod(hash(node), outer))"
            ),
        )
        .withColumn(
            "partner", expr("explode(sequence(if(block < 0, 0, -inner), outer - 1))")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("bucket", "low", "high", "block", "component", "shingles")
    )

    def find_block_edges(block_pair: pa.Table) -> pa.Table:
        centres = np.flatnonzero(
            block_pair["block"].to_numpy() == block_pair["high"].to_numpy()
        )
        component_ids = block_pair["component"].to_numpy()
        edges = find_spanning_edges(
            ShingleSets.of_blobs(block_pair["shingles"]),
            component_ids,
            centres,
            similarity.percent,
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
        )

    return block_pairs.groupBy("bucket", "low", "high").applyInArrow(
        find_block_edges, "source long, target long"
    )


def _text_hash() -> Column:
    """Hash the text. Together with ``doc_id``, this identifies a row's content even if ids are duplicated or null."""
    return xxhash64("text")


def _join_to_documents(
    docs: DataFrame, keys: DataFrame, name: str, join_type: str
) -> DataFrame:
    """Join materialized ``keys`` to the documents on ``doc_id`` and ``text_hash``, as the struct column ``name``."""
    key_struct = col(name)
    join_condition = col("doc_id").eqNullSafe(key_struct["doc_id"]) & (
        _text_hash() == key_struct["text_hash"]
    )
    return docs.join(
        broadcast_if_small(keys.select(struct("*").alias(name))),
        join_condition,
        join_type,
    )


def _compute_sketch(similarity: SimilarityConfig, texts: pa.Array) -> Fields:
    sets = ShingleSets.of_texts(texts, similarity.shingle_words)
    row_offsets = np.arange(len(texts) + 1)
    buckets = sets.buckets(similarity.bands, similarity.band_rows).view(np.int64)
    return {
        "n_shingles": sets.sizes,
        "digest": to_blobs(sets.digests().ravel(), 2 * row_offsets),
        "buckets": pa.ListArray.from_arrays(
            similarity.bands * row_offsets, buckets.ravel()
        ),
    }


def _pack_shingles(similarity: SimilarityConfig, texts: pa.Array) -> Fields:
    return {
        "shingles": to_blobs(*ShingleSets.of_texts(texts, similarity.shingle_words))
    }


def _unpack_shingles(blobs: pa.Array) -> Fields:
    sets = ShingleSets.of_blobs(blobs)
    return {
        "hashes": pa.ListArray.from_arrays(sets.offsets, sets.hashes.view(np.int64))
    }


def _compare_shingle_sets(
    similarity: SimilarityConfig, left_blobs: pa.Array, right_blobs: pa.Array
) -> Fields:
    left = ShingleSets.of_blobs(left_blobs)
    right = ShingleSets.of_blobs(right_blobs)
    return {
        "similar": is_similar(
            left.overlaps(right), left.sizes, right.sizes, similarity.percent
        )
    }
