"""Conversion propensity model that scores sessions at their start to guide bidding."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal, utc_date, utc_hour
from tallyhouse.operators.propensity import (
    ScoringResult,
    fit_propensity,
    evaluate_holdout,
)
from tallyhouse.plans.web.rollups import (
    DIMENSIONS,
    created_on,
    normalize_url,
    session_traffic,
)
from tallyhouse.plans.web.scope import SESSION_ID, URL, PAGEVIEW_ID
from tallyhouse.sources.workspace import materialize

TRAINED_UNTIL = "2013-10-01"
DRIFT_WINDOW_DAYS = 90
FEATURES = (*DIMENSIONS, "landing_page", "on_weekend", "quarter_of_day")


def build_session_features(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per session with the features known at its start and a conversion label."""
    landings = pageviews.groupBy(SESSION_ID).agg(
        F.min_by(URL, PAGEVIEW_ID).alias("landing_url")
    )
    return (
        session_traffic(sessions, orders)
        .join(landings, SESSION_ID, "left")
        .withColumns(
            {
                "landing_page": normalize_url("landing_url"),
                "on_weekend": F.weekday(created_on()) >= 5,
                "quarter_of_day": F.floor(utc_hour(F.col("created_at")) / 6),
                "converted": F.col("orders").isNotNull(),
            }
        )
        .select(SESSION_ID, "created_at", *FEATURES, "converted")
    )


def score_sessions(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    trained_until: str | datetime = TRAINED_UNTIL,
) -> ScoringResult:
    """Train on sessions before ``trained_until``, then score and evaluate the rest as a holdout."""
    is_train = F.col("created_at") < timestamp_literal(trained_until)
    # Conversion rates drift as the shop changes, so fit a base rate for each time window and
    # score holdout sessions with that of the most recent window.
    days_ago = F.datediff(utc_date(timestamp_literal(trained_until)), created_on())
    features = materialize(
        build_session_features(sessions, pageviews, orders)
    ).withColumn(
        "spans_ago", F.floor(F.greatest(days_ago, F.lit(0)) / DRIFT_WINDOW_DAYS)
    )
    model = fit_propensity(
        features.filter(is_train), (*FEATURES, "spans_ago"), "converted"
    )
    scored_holdout = model.score(features.filter(~is_train), "probability")
    scores = scored_holdout.select(SESSION_ID, "converted", "probability")
    return ScoringResult(scores, evaluate_holdout(scores, "converted", "probability"))
