"""Exact Jaccard similarity join of documents on word shingles, using a forest of signature trees.

Duplicates, and texts that differ only in shingles unique to them, are collapsed into one set. The
``forest`` module links similar sets, and the connected components are joined back to the documents.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import deduplicate_by_id, select_texts
from tallyhouse.llm.forest import TREE_SETS, all_links, spanning_links
from tallyhouse.llm.shingles import fingerprint_sets, find_shared_tokens
from tallyhouse.operators.joins import GROUP_SALTS, with_group_aggregates
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def _group_equivalent_sets(candidates: DataFrame) -> DataFrame:
    """Group sets that differ only in unshared shingles.

    Adds each group's representative (``leader``) and document count (``crowd``). Equivalent sets,
    such as a template filled in with serial numbers, have the same overlap with every other set, so
    only the representative needs to be indexed in a tree. They link to each other if their short
    prefix is non-empty.
    """
    group_key = F.struct("n_shingles", "cell", F.xxhash64("tokens"))
    aggregates = {"leader": F.min("doc_id"), "crowd": F.sum("copies")}
    keyed = candidates.withColumn("profile", group_key)
    return with_group_aggregates(keyed, "profile", aggregates, "doc_id").drop("profile")


def _attach_components(grouped_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add the representative's ``component`` and external link count (``others``) to each set."""
    components = connected_components(links.select("doc_id", "linked_to"))
    dfs = [
        grouped_sets.select("leader", "doc_id", "crowd", "n_short"),
        links.select(F.col("doc_id").alias("leader"), "n_links"),
        components.toDF("leader", "least"),
    ]
    aggregates = {"others": F.sum("n_links"), "component": F.min("least")}
    return with_group_aggregates(
        union_by_name(dfs), "leader", aggregates, "doc_id"
    ).dropna(subset="doc_id")


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    tree_sets: int = TREE_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard index of at least ``similarity``.

    Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component, including its own) and ``n_links`` (the number of linked documents,
    including duplicates). If ``count_links`` is false, ``n_links`` is omitted, which avoids
    pairwise comparison within large groups of near-duplicates; the components are the same.

    Words are split on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than a shingle counts as one shingle; a null or blank text has no shingles
    and no links. Rows with a null id are dropped, and for duplicate ids the text that sorts last is
    used. ``tree_sets`` controls task size and does not affect the result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = deduplicate_by_id(select_texts(docs))

    # Collapse duplicates into one set. Salting avoids skew when its result is joined back to them.
    fingerprint_cols = ["n_shingles", "print_1", "print_2"]
    fingerprints = materialize(fingerprint_sets(texts, shingle_words))
    fingerprints = fingerprints.withColumn(
        "salt", F.pmod(F.hash("doc_id"), F.lit(GROUP_SALTS))
    )
    sets = (
        fingerprints.filter("n_shingles > 0")
        .groupBy(fingerprint_cols)
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.collect_set("salt").alias("salts"),
        )
    )

    total_shingles = fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = materialize(
        find_shared_tokens(texts, sets, shingle_words, threshold, total_shingles)
    )
    grouped_sets = materialize(_group_equivalent_sets(candidates))
    representatives = grouped_sets.filter("doc_id = leader").withColumn(
        "copies", F.col("crowd")
    )
    links = (all_links if count_links else spanning_links)(
        representatives, threshold, tree_sets
    )

    has_internal_links = F.col("n_short") > 0
    inherits_component = has_internal_links | F.col("others").isNotNull()
    component = F.when(inherits_component, F.coalesce("component", "leader")).otherwise(
        F.col("doc_id")
    )
    clique_size = F.when(has_internal_links, F.col("crowd")).otherwise(F.col("copies"))
    set_results = (
        sets.join(_attach_components(grouped_sets, links), "doc_id", "left")
        .withColumns(
            {
                "component": component,
                "n_links": clique_size - 1 + F.zeroifnull("others"),
            }
        )
        .select(
            *fingerprint_cols, F.explode("salts").alias("salt"), "component", "n_links"
        )
    )
    groups = fingerprints.join(set_results, [*fingerprint_cols, "salt"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")
