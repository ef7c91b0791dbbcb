"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, with map-side aggregation, and a salted join. No task ever collects
all of a node's neighbours, and the number of iterations grows only polylogarithmically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.sources.tables import write_parquet
from tallyhouse.sources.workspace import new_run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    joined = with_group_aggregates(
        symmetric, "node", {"least": F.min("other")}, "other"
    )
    larger = joined.filter("other > node")
    return larger.select(
        F.col("other").alias("high"), F.least("least", "node").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = with_group_aggregates(edges, "high", {"least": F.min("low")}, "low")
    source = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(source.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest id in its ``component``.

    The smallest node itself has no row. Duplicate edges, self-loops and reversed edges are allowed.
    """
    id_cols = links.columns
    edges = links.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = edges.filter("high > low")
    while True:
        # A checkpoint would propagate the joins' size estimates, whose digit count multiplies
        # with every iteration.
        run_dir = new_run_dir(links.sparkSession, "components")
        edges = write_parquet(_small_star(_large_star(edges)), run_dir)
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
