"""Page-to-page transitions and the conversion probability they imply for each page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.ordered import with_lead
from tallyhouse.operators.walks import reach_probability
from tallyhouse.plans.web.rollups import normalize_url
from tallyhouse.plans.web.scope import SESSION_ID, SITE, URL, PAGEVIEW_ID
from tallyhouse.sources.workspace import materialize


def _count_transitions(pageviews: DataFrame) -> DataFrame:
    """Count ``transitions`` per ``page`` and ``next_page``. A null ``next_page`` marks an exit."""
    views = pageviews.dropna(subset=URL).select(
        SESSION_ID, PAGEVIEW_ID, normalize_url(URL).alias("page")
    )
    pairs = with_lead(views, SESSION_ID, PAGEVIEW_ID, "page", "next_page")
    return materialize(
        pairs.groupBy("page", "next_page").agg(F.count("*").alias("transitions"))
    )


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Compute each transition's share of its page's views. A null ``next_page`` marks an exit."""
    aggs = {"views": F.sum("transitions")}
    return with_group_aggregates(
        _count_transitions(pageviews), "page", aggs, spread_by="next_page"
    ).select(
        "page", "next_page", "transitions", ratio("transitions", "views").alias("share")
    )


def page_order_probability(
    pageviews: DataFrame, goal: str = SITE.thank_you
) -> DataFrame:
    """Estimate each page's probability of reaching ``goal`` from a Markov chain of transitions."""
    transitions = _count_transitions(pageviews).toDF("state", "next_state", "moves")
    return reach_probability(transitions, goal.lower()).toDF(
        "page", "pageviews", "order_probability"
    )
