"""Set similarity self-join using a forest of signature trees.

A single tree over the whole corpus would prune nothing, since its upper bitmaps would be all ones.
Instead, sets that are likely to be similar are bucketed by min-hash (``cell``) into trees of
bounded size. Spark pairs up trees whose roots share a rare token and have compatible set sizes,
and a task traverses each pair.

The input sets are rows of ``shingles.find_shared_tokens``.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.signature_tree import Level, leaves, find_similar_pairs
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.sources.workspace import materialize

# A tree holds about TREE_SETS sets, or fewer if they have more than SET_SHINGLES shingles.
TREE_SETS, SET_SHINGLES = 1024, 512

# With up to this many trees in a bucket, traversing all pairs is cheaper than clustering first.
_SMALL_GROUP_TREES = 4
_NO_CLUSTER = 0


class _TreeSets:
    """The sets in one tree, unpacked into NumPy arrays."""

    def __init__(self, members: pa.StructArray) -> None:
        self.ids, self.sizes, self.copies = (
            members.field(name).to_numpy()
            for name in ("doc_id", "n_shingles", "copies")
        )
        tokens = members.field("tokens")
        self.tokens = tokens.flatten().to_numpy()
        self.weights = members.field("weights").flatten().to_numpy()
        self.owners = np.repeat(
            np.arange(len(members)), np.diff(tokens.offsets.to_numpy())
        )

    def leaves(self, common: np.ndarray, bit_offsets: np.ndarray) -> Level:
        """Build leaf bitmaps in which each of the ``common`` tokens has one bit per shingle."""
        indices = np.searchsorted(common[:-1], self.tokens)
        weights = np.where(common[indices] == self.tokens, self.weights, 0)
        bits = concat_ranges(bit_offsets[indices], weights)
        return leaves(
            np.repeat(self.owners, weights), bits, self.sizes, bit_offsets[-1]
        )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find roots of each edge (a, b) in place."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _join_trees(left: _TreeSets, right: _TreeSets, threshold: Fraction) -> np.ndarray:
    """Return (doc_id, link count, root doc_id) per linked set: a spanning forest, not all pairs."""
    common, indices, _ = np.intersect1d(left.tokens, right.tokens, return_indices=True)
    bit_offsets = lengths_to_offsets(left.weights[indices])
    left_leaves = left.leaves(common, bit_offsets)
    if left is right:
        right_leaves = left_leaves
        ids = left.ids
        right_offset = 0
    else:
        right_leaves = right.leaves(common, bit_offsets)
        ids = np.concatenate([left.ids, right.ids])
        right_offset = len(left.ids)

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for a, b in find_similar_pairs(left_leaves, right_leaves, threshold):
        np.add.at(link_counts, a, right.copies[b])
        np.add.at(link_counts, b + right_offset, left.copies[a])
        _union_roots(roots, a, b + right_offset)
    return np.stack([ids, link_counts, ids[roots]])[:, link_counts > 0]


def _tree_count(tree_sets: int) -> Column:
    """Return an aggregate expression for the number of ``trees`` a group of sets needs."""
    load = F.sum(F.greatest(F.col("n_shingles") / SET_SHINGLES, F.lit(1)))
    return F.ceil(load / tree_sets).alias("trees")


def _assign_trees(sets: DataFrame, tree_sets: int) -> DataFrame:
    """Hash each set to a ``tree``, whose index among its bucket's ``trees`` is ``place``."""
    return (
        with_group_aggregates(sets, "cell", {"trees": _tree_count(tree_sets)}, "doc_id")
        .withColumn("place", F.pmod(F.xxhash64("doc_id"), "trees"))
        .withColumn("tree", F.xxhash64("cell", "place"))
    )


def _index_roots_by_token(
    planted: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Index trees by rare ``token``: ``a`` for the smaller set of a pair, ``b`` for the larger."""

    def group_by_prefix_token(length_col: str, alias: str) -> GroupedData:
        token = F.explode(F.slice("tokens", 1, F.col(length_col).cast("int"))).alias(
            "token"
        )
        postings = planted.select(
            token, *keys, F.col("tree").alias(alias), "n_shingles"
        )
        return postings.groupBy("token", *keys, alias)

    small = group_by_prefix_token("n_short", "a").agg(
        F.max("n_shingles").alias("largest")
    )
    return small, group_by_prefix_token("n_long", "b").agg(
        F.min("n_shingles").alias("smallest")
    )


def _candidate_tree_pairs(token_matches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct tree pairs that share a token and pass the Jaccard length filter."""
    length_filter = threshold.denominator * F.col(
        "largest"
    ) >= threshold.numerator * F.col("smallest")
    ordered_pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return token_matches.filter(length_filter).select(*ordered_pair).distinct()


def _traverse(planted: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (doc_id, n_links, linked_to) for each linked set in each of the tree ``pairs``."""

    def join_pair(pair: pa.ListScalar) -> np.ndarray:
        sides = [_TreeSets(tree.values) for tree in pair]
        return _join_trees(sides[0], sides[-1], threshold)

    def join_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            links = np.hstack([join_pair(pair) for pair in batch["trees"]])
            yield pa.record_batch(list(links), ["doc_id", "n_links", "linked_to"])

    member = F.struct("kin", "n_shingles", "doc_id", "copies", "tokens", "weights")
    trees = planted.groupBy("tree").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    return materialize(
        pairs.withColumn("tree", F.explode(F.array_distinct(F.array("a", "b"))))
        .join(trees, "tree")
        .groupBy("a", "b")
        .agg(F.collect_list("members").alias("trees"))
        .mapInArrow(join_pairs, "doc_id long, n_links long, linked_to long")
    )


def all_links(
    sets: DataFrame, threshold: Fraction, tree_sets: int = TREE_SETS
) -> DataFrame:
    """Return rows of a set's ``doc_id``, a partial ``n_links`` count and a ``linked_to`` set.

    A set's partial counts sum to the total ``copies`` of all sets similar to it. The id pairs form
    the same connected components as the full similarity graph, with far fewer edges.
    """
    assigned = materialize(_assign_trees(sets, tree_sets))
    small, large = _index_roots_by_token(assigned)
    return _traverse(
        assigned,
        _candidate_tree_pairs(small.join(large, "token"), threshold),
        threshold,
    )


def _assign_clusters(sets: DataFrame, links: DataFrame, tree_sets: int) -> DataFrame:
    """Assign a cluster id (``grove``) and its own bucket to each component larger than one tree."""
    components = connected_components(links.select("doc_id", "linked_to")).toDF(
        "doc_id", "least"
    )
    members = sets.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.xxhash64(F.coalesce("least", "doc_id")).alias("grove")
    )
    with_counts = with_group_aggregates(
        members, "grove", {"trees": _tree_count(tree_sets)}, "doc_id"
    )
    clusters = with_counts.filter("trees > 1").select("doc_id", "grove")
    return sets.join(clusters, "doc_id", "left").withColumns(
        {
            "cell": F.coalesce("grove", "cell"),
            "grove": F.coalesce("grove", F.lit(_NO_CLUSTER)),
        }
    )


def spanning_links(
    sets: DataFrame, threshold: Fraction, tree_sets: int = TREE_SETS
) -> DataFrame:
    """Return rows with the same schema and connectivity as ``all_links``, but inexact counts.

    Each tree in a large bucket is first traversed with just one other tree. The sets this connects
    form a cluster, within which further links are redundant. Only tree pairs that do not share a
    cluster remain, so the cost of a group of near-duplicates is linear instead of quadratic.
    """
    # Bucket by both min-hashes to connect near-duplicates that are spread over several buckets.
    bucketed = sets.withColumn("cell", F.explode(F.array("cell", "kin")))
    is_large_bucket = F.col("trees") > _SMALL_GROUP_TREES
    if (
        bucketed.groupBy("cell")
        .agg(_tree_count(tree_sets))
        .filter(is_large_bucket)
        .count()
        == 0
    ):
        return all_links(sets, threshold, tree_sets)

    large_buckets = materialize(
        _assign_trees(bucketed, tree_sets).filter(is_large_bucket)
    )
    seed_pairs = large_buckets.select(
        "tree", F.xxhash64("cell", F.shiftright("place", 1))
    ).toDF("a", "b")
    seed_links = _traverse(large_buckets, seed_pairs.distinct(), threshold)

    assigned = materialize(
        _assign_trees(_assign_clusters(sets, seed_links, tree_sets), tree_sets)
    )
    small, large = _index_roots_by_token(assigned, "grove")
    # Join to a token's clusters before their trees, so intra-cluster pairs are never enumerated.
    token_matches = (
        small.withColumnRenamed("grove", "own")
        .join(large.select("token", "grove").distinct(), "token")
        .filter((F.col("grove") != F.col("own")) | (F.col("grove") == _NO_CLUSTER))
        .join(large, ["token", "grove"])
    )
    return seed_links.union(
        _traverse(assigned, _candidate_tree_pairs(token_matches, threshold), threshold)
    )
