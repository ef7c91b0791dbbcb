"""Distributed restarted GMRES (Saad and Schultz, 1986) for sparse linear systems ``x = P x + b``.

Fixed-point iteration needs one iteration per step of a walk over ``P``. GMRES instead combines all
previous iterations, which eliminates a slowly converging cycle within a few of them. Each unknown
is a row holding its component of every basis vector; only inner products reach the driver.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

# An unknown with more dependent equations fans out through relay rows of about this many each.
DEPENDENTS_PER_ROW = 10_000

# Iterations before the first restart, and the residual reduction per cycle that rounding error allows.
_FIRST_CYCLE, _CYCLE_GAIN = 48, 1e-7
# Large enough that the product of two such values does not lose precision to underflow.
_EPSILON = 1e-140
_KEY_COLUMNS = ("unknown", "relay")


def _build_matrix_rows(
    terms: DataFrame, constants: DataFrame, users_per_row: int
) -> DataFrame:
    """Build one row per unknown and relay, listing its dependent equations in ``users``."""
    terms_with_counts = with_group_aggregates(
        terms, "used", {"uses": F.count("*")}, spread_by="unknown"
    )
    num_relays = F.ceil(F.col("uses") / users_per_row)
    relay_id = F.when(
        num_relays > 1, 1 + F.pmod(F.xxhash64("unknown"), num_relays)
    ).otherwise(0)
    dependent = F.struct("unknown", F.lit(0).cast("long").alias("relay"), "factor")
    direct_edges = (
        terms_with_counts.groupBy("used", relay_id)
        .agg(F.collect_list(dependent))
        .toDF(*_KEY_COLUMNS, "users")
    )

    relay_target = F.array(F.struct(*_KEY_COLUMNS, F.lit(1.0).alias("factor"))).alias(
        "users"
    )
    relay_edges = direct_edges.filter("relay > 0").select("unknown", relay_target)
    return (
        union_by_name([direct_edges, relay_edges, constants])
        .groupBy("unknown", F.zeroifnull("relay").alias("relay"))
        .agg(
            F.flatten(F.collect_list("users")).alias("users"),
            F.zeroifnull(F.sum("constant")).alias("constant"),
        )
    )


def _multiply(df: DataFrame, vector: Column) -> DataFrame:
    """Add ``P vector`` as ``product`` and ``P |vector|`` as ``magnitude``, in one shuffle."""
    term = (F.col("factor") * F.col("sent")).alias("term")
    terms = df.select(F.inline("users"), vector.alias("sent")).select(
        *_KEY_COLUMNS, term
    )
    state = df.select(
        *_KEY_COLUMNS, F.struct(*df.drop(*_KEY_COLUMNS, "product").columns).alias("own")
    )
    return (
        union_by_name([terms, state])
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.collect_list("own")[0].alias("own"),
            F.zeroifnull(F.sum("term")).alias("product"),
            F.zeroifnull(F.sum(F.abs("term"))).alias("magnitude"),
        )
        .select(*_KEY_COLUMNS, "own.*", "product", "magnitude")
    )


def _checkpoint_and_aggregate(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, np.ndarray]:
    """Checkpoint ``df`` and compute the SQL ``aggregates`` in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        df.observe(observation, F.expr(f"array({', '.join(aggregates)}) AS results"))
    )
    return checkpointed, np.array(list(observation.get["results"]), float)


def _run_solver_cycle(
    df: DataFrame, norm: float, target_norm: float, max_iter: int
) -> tuple[DataFrame, bool]:
    """Run one GMRES cycle, updating ``value`` to reduce the scaled residual ``norm`` to ``target_norm``."""
    df = df.withColumn("basis", F.array(F.col("residual") / norm)).drop("residual")
    hessenberg = np.zeros((max_iter + 1, max_iter))
    for dim in range(1, max_iter + 1):
        df = _multiply(df, F.element_at("basis", -1) * F.col("scale")).drop("magnitude")
        dot_exprs = [
            *(f"sum(product * basis[{k}])" for k in range(dim)),
            "sum(product * product)",
        ]
        df, dot_products = _checkpoint_and_aggregate(
            df.withColumn("product", F.expr("product / scale")), *dot_exprs
        )
        projections = dot_products[:-1]
        orthogonal_norm = np.sqrt(max(dot_products[-1] - projections @ projections, 0))
        hessenberg[: dim + 1, dim - 1] = [*projections, orthogonal_norm]

        system = np.eye(dim + 1, dim) - hessenberg[: dim + 1, :dim]
        e1 = np.eye(dim + 1)[0]
        weights = np.linalg.lstsq(system, norm * e1, rcond=None)[0]
        residual_norm = np.linalg.norm(system @ weights - norm * e1)
        if (
            converged := residual_norm <= target_norm
            or orthogonal_norm <= _CYCLE_GAIN * np.sqrt(dot_products[-1])
        ):
            break
        next_vector = (
            F.col("product") - _linear_combination(projections)
        ) / orthogonal_norm
        df = df.withColumn("basis", F.array_append("basis", next_vector))
    value = F.col("value") + F.col("scale") * _linear_combination(weights)
    return (
        df.select(*_KEY_COLUMNS, "users", "constant", value.alias("value")),
        converged,
    )


def _linear_combination(weights: np.ndarray) -> Column:
    terms = F.zip_with(
        F.slice("basis", 1, len(weights)), F.lit(weights), lambda a, b: a * b
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def solve(
    terms: DataFrame,
    constants: DataFrame,
    tolerance: float,
    users_per_row: int = DEPENDENTS_PER_ROW,
) -> DataFrame:
    """Solve ``x = P x + b`` and return the ``value`` of each ``unknown``.

    ``terms`` holds ``P`` as (``unknown``, ``used``, ``factor``), with positive factors that sum to
    at most 1 per unknown. ``constants`` holds ``b`` as (``unknown``, ``constant``), with a
    non-negative constant for every unknown.

    Every equation is solved to a relative ``tolerance``, however small its magnitude, and an
    unknown that depends on no nonzero constant stays exactly 0. There is no iteration limit.
    """
    df = _build_matrix_rows(terms, constants, users_per_row).withColumn(
        "value", F.col("constant")
    )
    row_scale = F.greatest(F.col("constant") + F.col("magnitude"), F.abs("value"))
    max_iter = _FIRST_CYCLE
    while True:
        df = _multiply(df, F.col("value")).withColumns(
            {
                "residual": F.expr("constant + product - value"),
                "scale": F.when(
                    row_scale > 0, F.greatest(row_scale, F.lit(_EPSILON**2))
                ),
            }
        )
        df, (max_residual, min_scale, num_unreached, unscaled_norm, scaled_norm) = (
            _checkpoint_and_aggregate(
                df.drop("magnitude"),
                "zeroifnull(max(abs(residual / scale)))",
                "min(scale)",
                f"count_if(value = 0 AND abs(residual) > {_EPSILON})",
                "sqrt(sum(residual * residual))",
                "sqrt(sum(pow(residual / scale, 2)))",
            )
        )
        log.info("the equations are met to a relative %.1e", max_residual)
        if max_residual <= tolerance:
            return df.filter("relay = 0").select("unknown", "value")

        # Run unscaled cycles until every unknown has a rough estimate, then scale to weight them equally.
        scale = F.lit(1.0) if num_unreached else F.coalesce("scale", F.lit(min_scale))
        norm = unscaled_norm if num_unreached else scaled_norm
        df = df.withColumn("scale", scale).withColumn(
            "residual", F.expr("residual / scale")
        )
        target_norm = max(norm * _CYCLE_GAIN, 0 if num_unreached else tolerance / 2)
        df, converged = _run_solver_cycle(df, norm, target_norm, max_iter)
        max_iter = max_iter if converged else 2 * max_iter
