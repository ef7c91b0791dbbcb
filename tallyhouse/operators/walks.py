"""Probability that a random walk over observed transitions eventually reaches a target state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import equations
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.sources.tables import write_parquet
from tallyhouse.sources.workspace import new_run_dir

RELATIVE_ERROR = 1e-5

# Lower bound on the solver tolerance, set by floating-point precision.
_TOLERANCE = 1e-12


def reach_probability(
    transitions: DataFrame,
    target_state: str,
    users_per_row: int = equations.DEPENDENTS_PER_ROW,
) -> DataFrame:
    """Return each state's total ``moves`` and its ``probability`` of reaching ``target_state``.

    ``transitions`` holds the count for each (``state``, ``next_state``) pair, with a null
    ``next_state`` where a walk ended. It is scanned several times, so it should be cheap to read.

    The same solver is used for all graph sizes. The iteration count grows with the graph's
    diameter, not with how long walks spend in cycles.
    """
    states = transitions.groupBy("state").agg(F.sum("moves").alias("moves"))
    total_transitions = transitions.agg(F.sum("moves")).first()[0]
    if not total_transitions:
        return states.withColumn("probability", F.lit(0.0))

    # Residual error accumulates at each step, and one walk may span all observed transitions.
    probabilities = equations.solve(
        _compress_chains(_build_transition_edges(transitions, target_state)).toDF(
            "unknown", "used", "factor"
        ),
        states.select("state", (F.col("state") == target_state).cast("double")).toDF(
            "unknown", "constant"
        ),
        max(RELATIVE_ERROR / total_transitions, _TOLERANCE),
        users_per_row,
    )
    return states.join(probabilities.toDF("state", "chance"), "state").select(
        "state", "moves", F.least("chance", F.lit(1.0)).alias("probability")
    )


def _build_transition_edges(transitions: DataFrame, target_state: str) -> DataFrame:
    """Compute each edge's ``share`` of its state's outgoing transitions.

    Self-loops are excluded because they do not affect the probability of reaching the target.
    """
    state = F.col("state")
    outgoing = transitions.filter(
        (state != target_state) & ~state.eqNullSafe(F.col("next_state"))
    )
    return (
        with_group_aggregates(
            outgoing, "state", {"all": F.sum("moves")}, spread_by="next_state"
        )
        .filter(F.col("next_state").isNotNull())
        .select("state", "next_state", (F.col("moves") / F.col("all")).alias("share"))
    )


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Use pointer jumping to bypass states that have a single outgoing edge.

    Crawlers produce chains of pages visited once each, which the solver would traverse one state
    per iteration. Each pass here doubles the distance skipped without adding edges.
    """

    def materialize_edges(frame: DataFrame) -> DataFrame:
        # A checkpoint would propagate the join size estimates, whose digit count doubles each pass.
        return write_parquet(frame, new_run_dir(frame.sparkSession, "walk_edges"))

    edges = materialize_edges(edges)
    for _ in range(edges.count().bit_length()):
        chain_edges = (
            edges.groupBy(F.col("state").alias("entrance"))
            .agg(
                F.count("*").alias("ways"),
                F.max(F.struct("next_state", "share")).alias("way"),
            )
            .filter(
                (F.col("ways") == 1) & (F.col("way.next_state") != F.col("entrance"))
            )
            .select(F.col("entrance").alias("next_state"), "way")
        )
        if (
            edges.select("next_state")
            .distinct()
            .join(chain_edges, "next_state", "semi")
            .isEmpty()
        ):
            break
        # Add each chain edge as an extra row in its state's group so the salted join handles skew.
        combined = edges.unionByName(chain_edges, allowMissingColumns=True)
        with_next_hop = with_group_aggregates(
            combined, "next_state", {"onward": F.max("way")}, "state"
        )
        next_state = F.coalesce("onward.next_state", "next_state").alias("next_state")
        share = F.sum(F.col("share") * F.coalesce("onward.share", F.lit(1.0))).alias(
            "share"
        )
        edges = materialize_edges(
            with_next_hop.filter("way IS NULL").groupBy("state", next_state).agg(share)
        )
    return edges
