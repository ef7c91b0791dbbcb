"""Propensity models that estimate the probability of a binary outcome from categorical features."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.sources.schemas import DOUBLE, LONG, build_schema
from tallyhouse.sources.tables import create_local_relation, write_parquet
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

NUM_HASH_FEATURES = 2**17
# Precision of the Gaussian prior (L2 penalty): shrinks coefficients of rare values, not common ones.
PRIOR_PRECISION = 10.0


@dataclass(frozen=True)
class EvaluationMetrics:
    """Evaluation metrics for a model's scores on the holdout set."""

    rows: int
    positive_share: float | None
    mean_score: float | None
    area_under_roc: float | None


class ScoringResult(NamedTuple):
    """A model's scores and its holdout evaluation metrics."""

    scores: DataFrame
    quality: EvaluationMetrics

    def store(self, output_dir: str) -> tuple[DataFrame, DataFrame]:
        """Overwrite ``output_dir/scores`` and ``output_dir/quality``, and return both DataFrames."""
        schema = build_schema(
            **dict.fromkeys(vars(self.quality), DOUBLE) | {"rows": LONG}
        )
        metrics = create_local_relation(
            self.scores.sparkSession, [astuple(self.quality)], schema
        )
        scores = write_parquet(self.scores, f"{output_dir}/scores")
        return scores, write_parquet(metrics, f"{output_dir}/quality")


@dataclass(frozen=True)
class PropensityModel:
    """A fitted model. If the training data had only one class, every row scores ``base_rate``."""

    features: Sequence[str]
    base_rate: float
    fitted: PipelineModel | None = None
    coefficients: int = NUM_HASH_FEATURES

    def score(self, df: DataFrame, alias: str) -> DataFrame:
        """Add the predicted probability as ``alias``. Null and unseen feature values are allowed."""
        if self.fitted is None:
            return df.withColumn(alias, F.lit(self.base_rate))
        hashed = df.withColumn("_slots", _slots(self.features, self.coefficients))
        predictions = self.fitted.transform(hashed)
        return predictions.select(
            *df.columns, vector_to_array("_chances")[1].alias(alias)
        )


def _slots(features: Sequence[str], num_buckets: int) -> Column:
    """Return each feature's hash bucket index as a string. Null is treated as its own category."""
    hashes = (F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in features)
    return F.array([F.pmod(hashed, num_buckets).cast("string") for hashed in hashes])


def fit_propensity(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    num_buckets: int = NUM_HASH_FEATURES,
) -> PropensityModel:
    """Fit a logistic regression of the boolean ``label`` on categorical ``features``.

    Examples with identical features are aggregated into weighted rows. The fit is the same as on
    all rows, but each iteration reads only the distinct combinations. Every feature value, however
    rare, is hashed to one of ``num_buckets`` buckets. Unused buckets would keep a coefficient of 0,
    so they are omitted from the vectors exchanged between driver and executors in each iteration.
    """
    counts = materialize(
        train_df.groupBy(*features)
        .agg(F.count("*").alias("rows"), F.count_if(label).alias("positives"))
        .select(_slots(features, num_buckets).alias("_slots"), "rows", "positives")
    )
    bucket_aggregates = [
        F.collect_set(F.col("_slots")[i]) for i in range(len(features))
    ]
    num_rows, num_positives, *used_buckets = counts.agg(
        total("rows"), total("positives"), *bucket_aggregates
    ).first()
    base_rate = (num_positives + 1) / (num_rows + 2)
    if num_positives in (0, num_rows):
        return PropensityModel(features, base_rate)

    encoder = CountVectorizerModel.from_vocabulary(
        sorted(set().union(*used_buckets)), "_slots", "_vector"
    )
    regression = LogisticRegression(
        featuresCol="_vector",
        labelCol="outcome",
        weightCol="weight",
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
        # Spark divides the loss by the total weight, so the prior must be scaled the same way.
        regParam=PRIOR_PRECISION / num_rows,
        standardization=False,
        tol=1e-4,
    )
    weighted_examples = counts.selectExpr(
        "_slots", "stack(2, 1, positives, 0, rows - positives) AS (outcome, weight)"
    )
    model = regression.fit(encoder.transform(weighted_examples.filter("weight > 0")))
    # The training summary references the session, which cannot be serialized to tasks once it has
    # observed a metric. Scoring does not need the summary.
    model._java_obj.setSummary(counts.sparkSession._jvm.scala.Option.empty())
    return PropensityModel(
        features, base_rate, PipelineModel([encoder, model]), num_buckets
    )


def evaluate_holdout(
    predictions: DataFrame, label: str, score: str
) -> EvaluationMetrics:
    """Compute and log ranking and calibration metrics for ``score`` against the boolean ``label``."""
    counts = materialize(
        predictions.groupBy(
            F.col(score).alias("score"), F.col(label).cast("double").alias("label")
        ).agg(F.count("*").alias("weight"))
    )
    weight = F.col("weight")
    num_rows, positive_rate, mean_score = counts.agg(
        total(weight),
        F.sum(weight * F.col("label")) / F.sum(weight),
        F.sum(weight * F.col("score")) / F.sum(weight),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight"
    )
    auc = evaluator.evaluate(counts) if num_rows and 0 < positive_rate < 1 else None
    metrics = EvaluationMetrics(num_rows, positive_rate, mean_score, auc)
    log.info("held-out quality for %s: %s", label, metrics)
    return metrics
