"""Near-duplicate document detection using SimHash and a self-join of a binary fingerprint trie.

Trie nodes are traversed in pairs. Each pair accumulates the Hamming distance between its prefixes
and is pruned once that exceeds the threshold. Spark joins traverse the upper levels until both
subtrees of a pair are small, and a single task then traverses each such pair down to the leaves.

If two fingerprints are within the threshold, one of their halves holds at most half the differing
bits. Each fingerprint is therefore inserted into two tries, one per ordering of its halves, with a
tighter threshold on the first half. No matches are lost, and at distance 2 a node at depth d is
paired with about d nodes instead of d^2/2.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.documents import min_id_key, with_document_key
from tastegrid.llm.kernels.simhash import (
    BITS,
    HALF_BITS,
    compute_simhashes,
    subtree_links,
)
from tastegrid.operators.components import merge_connected_nodes
from tastegrid.plans.joins import lookup_join
from tastegrid.plans.scratch import Scratch, materialize

BITS_PER_JOIN = 4
LEAVES_PER_SUBTREE = 1 << 15
ENDS = ("near", "far")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a bigint of the bits set in over half the shingle hashes, or 0 if there are no words."""
    return F.arrow_udf(lambda texts: compute_simhashes(texts, shingle_words), "bigint")(
        text
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    A group is a connected component of fingerprints at most ``max_distance`` bits apart. Null texts
    and texts without words have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. ``component_id`` ignores null ids, so it is null only if every id in the group is.
    """
    doc_fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    return lookup_join(doc_fingerprints, groups, "fingerprint").select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the lowest id, nulls last.

    Ties, such as duplicate rows, are broken by a row hash. Only tied rows have their text
    aggregated. All other rows are filtered by a single anti join against the keys to drop.
    """
    doc_fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        lookup_join(doc_fingerprints, groups, "fingerprint")
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
        .drop("count")
    )
    keyed_docs = with_document_key(docs)
    tied_keys = duplicate_keys.filter("leads")
    deduplicated = keyed_docs.join(duplicate_keys, "key", "anti").select("row")
    if not tied_keys.isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        resolved = (
            keyed_docs.join(materialize(tied_keys), "key", "semi")
            .groupBy("key")
            .agg(min_hash_row)
        )
        deduplicated = deduplicated.union(resolved.select("row"))
    return deduplicated.select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return ``near_id`` and ``far_id`` for distinct fingerprints within ``max_distance`` bits.

    A pair found in both tries appears twice. The result depends on tables in ``scratch``.
    """
    if not 0 <= max_distance <= BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS}")
    thresholds = [
        [half_threshold] * (HALF_BITS + 1) + [max_distance] * HALF_BITS
        for half_threshold in (max_distance // 2, (max_distance - 1) // 2)
    ]
    leaves = fingerprints.select(F.explode(F.lit([0, 1])).alias("trie"), "fingerprint")
    leaves = leaves.select(
        F.col("trie").cast("bigint"), _in_trie_order("fingerprint", "path")
    )
    pairs = fingerprints.sparkSession.range(2).selectExpr(
        "id AS trie", "id AS near", "id AS far", "0 AS errors"
    )
    edges_by_depth = []
    for depth in range(BITS_PER_JOIN, BITS, BITS_PER_JOIN):
        prefix = F.shiftrightunsigned("path", BITS - depth)
        leaves = leaves.withColumn("node", F.shiftleft("trie", depth).bitwiseOR(prefix))
        too_large = (F.count("*") > LEAVES_PER_SUBTREE) & F.lit(
            depth + BITS_PER_JOIN < BITS
        )
        nodes = scratch.table(leaves.groupBy("node").agg(too_large.alias("large")))
        pairs = scratch.table(
            _expand_node_pairs(
                pairs, nodes, [by_depth[depth] for by_depth in thresholds]
            )
        )

        small_pairs = _with_subtrees(
            pairs.filter(~F.col("large")), leaves, nodes.filter("large")
        )
        traverse = partial(subtree_links, depth=depth, budgets=thresholds)
        edges_by_depth.append(
            small_pairs.mapInArrow(traverse, "trie bigint, near bigint, far bigint")
        )

        pairs = pairs.filter("large")
        if pairs.isEmpty():
            break
        frontier = pairs.select(F.explode(F.array(*ENDS)).alias("node")).distinct()
        leaves = scratch.table(lookup_join(leaves, frontier, "node", "semi"))
    edges = reduce(DataFrame.union, edges_by_depth)
    return edges.select(*(_in_trie_order(end, f"{end}_id") for end in ENDS))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and a mapping from fingerprint to its group's canonical key."""
    doc_fingerprints = materialize(
        with_document_key(docs).select(
            "key", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        nodes = scratch.table(
            doc_fingerprints.groupBy("fingerprint").agg(min_id_key().alias("key"))
        )
        edges = find_hamming_edges(nodes, max_distance, scratch)
        nodes = merge_connected_nodes(
            nodes.withColumn("node", F.col("fingerprint")), edges, scratch
        )
        canonical_keys = nodes.groupBy("node").agg(min_id_key().alias("leader"))
        groups = lookup_join(nodes, canonical_keys, "node").select(
            "fingerprint", "leader"
        )
        return doc_fingerprints, materialize(groups)


def _in_trie_order(bits: str, output_col: str) -> Column:
    """Convert a fingerprint to its trie path, or back, by swapping halves for the second trie."""
    swapped = F.shiftleft(bits, HALF_BITS).bitwiseOR(
        F.shiftrightunsigned(bits, HALF_BITS)
    )
    return F.when(F.col("trie") == 0, F.col(bits)).otherwise(swapped).alias(output_col)


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, threshold_by_trie: list[int]
) -> DataFrame:
    """Expand node pairs into pairs of their children, pruning those over the distance threshold."""
    pairs = pairs.withColumnsRenamed({end: f"{end}_parent" for end in ENDS})
    for end in ENDS:
        end_children = children.select(
            F.shiftright("node", BITS_PER_JOIN).alias(f"{end}_parent"),
            F.col("node").alias(end),
            F.col("large").alias(f"{end}_large"),
        )
        pairs = pairs.join(end_children, f"{end}_parent")
    differing_bits = (
        F.col("near").bitwiseXOR(F.col("far")).bitwiseAND((1 << BITS_PER_JOIN) - 1)
    )
    distance = F.col("errors") + F.bit_count(differing_bits)
    within_threshold = distance <= F.lit(threshold_by_trie)[F.col("trie")]
    return pairs.filter((F.col("near") <= F.col("far")) & within_threshold).select(
        "trie",
        *ENDS,
        distance.alias("errors"),
        F.expr("near_large OR far_large").alias("large"),
    )


def _with_subtrees(
    pairs: DataFrame, leaves: DataFrame, large_nodes: DataFrame
) -> DataFrame:
    subtrees = (
        lookup_join(leaves, large_nodes, "node", "anti")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("path")))
    )
    for end in ENDS:
        pairs = pairs.join(subtrees.toDF(end, f"{end}_paths"), end)
    return pairs
