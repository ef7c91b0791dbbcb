"""Item-to-item product recommendations based on co-purchase counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup, with_group_aggregates
from tallyhouse.plans.customers.cleaning import CUSTOMER, clean_transactions
from tallyhouse.session import get_shuffle_parallelism
from tallyhouse.sources.tables import save_table
from tallyhouse.sources.workspace import materialize

DEFAULT_NUM_OFFERS = 3

# Baskets with more products than this are split so pair generation runs across several tasks.
PRODUCTS_PER_PART = 250

# Target number of (customer, product) scores that a task holds in memory.
SCORES_PER_TASK = 500_000

# Nearest neighbours per product, per offer, used to select candidates. Affects cost, not results.
CLOSEST_PER_OFFER = 5


def _compute_affinities(owned: DataFrame) -> DataFrame:
    """Count the customers who own both products of each pair, including self-pairs."""
    aggregates = {"parts": F.ceil(F.count("*") / PRODUCTS_PER_PART)}
    baskets = (
        with_group_aggregates(owned, CUSTOMER, aggregates, spread_by="owned_id")
        .groupBy(
            CUSTOMER, "parts", F.pmod(F.xxhash64("owned_id"), "parts").alias("part")
        )
        .agg(F.collect_list("owned_id").alias("ids"))
        .select(
            CUSTOMER, "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "ids"
        )
    )
    return (
        baskets.toDF(CUSTOMER, "a", "b", "ids")
        .join(baskets.toDF(CUSTOMER, "b", "a", "others"), [CUSTOMER, "a", "b"])
        .select(F.explode("ids").alias("owned_id"), "others")
        .select("owned_id", F.explode("others").alias("product_id"))
        .groupBy("owned_id", "product_id")
        .agg(F.count("*").alias("affinity"))
    )


def _estimate_scoring_partitions(owned: DataFrame, affinities: DataFrame) -> int:
    """Estimate the partition count needed to fit scores in memory and fully use the cluster."""
    num_customers = owned.select(CUSTOMER).distinct().count()
    # A product's maximum affinity is its self-affinity, which equals its number of owners.
    term_counts = affinities.groupBy("owned_id").agg(
        (F.max("affinity") * F.count("*")).alias("terms")
    )
    num_products, num_terms = term_counts.agg(F.count("*"), F.sum("terms")).first()
    # Add headroom for skew, since hash partitioning distributes customers unevenly.
    num_scores = min(num_customers * num_products, num_terms or 0) * 3 // 2
    return max(
        get_shuffle_parallelism(owned.sparkSession), -(-num_scores // SCORES_PER_TASK)
    )


def _is_self_pair() -> Column:
    return F.col("product_id") == F.col("owned_id")


def _top_affinities(affinities: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` affinities per product, ranking the self-pair first.

    The ``rest`` column is an upper bound on the product's excluded affinities.
    """
    product_window = Window.partitionBy("owned_id")
    rank = F.col("rank")
    rank_window = product_window.orderBy(
        F.desc("affinity"), F.desc(_is_self_pair()), "product_id"
    )
    excluded_affinity = F.when(rank > size, F.col("affinity")).otherwise(0)
    return (
        affinities.withColumn("rank", F.row_number().over(rank_window))
        .filter(rank <= size + 1)
        .withColumn("rest", F.max(excluded_affinity).over(product_window))
        .filter(rank <= size)
        .drop("rank")
    )


def _build_score_terms(
    owned: DataFrame, affinities: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each customer's owned products to their affinities, partitioned by customer."""
    terms = join_lookup(
        owned.repartition(num_partitions, CUSTOMER), affinities, "owned_id"
    )
    # Spark skips this shuffle after a broadcast join, which preserves the partitioning.
    return terms.repartition(num_partitions, CUSTOMER)


def _with_candidates(
    top_terms: DataFrame, offers: int, max_candidates: int
) -> DataFrame:
    """Return each customer's owned products with a ``shortlist`` of candidate recommendations.

    ``bar`` is a score threshold reached by at least ``offers`` products, falling back to the
    minimum possible score. A product outside the top affinities of every owned product scores at
    most ``ceiling``; any other scores at most ``ceiling + lead``. The shortlist is null if these
    bounds prune nothing or leave more than ``max_candidates`` products.
    """
    customer_window = (
        Window.partitionBy(CUSTOMER)
        .orderBy(F.desc("least"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_owned = F.col("rest").isNotNull()
    upper_bound = F.col("ceiling")
    threshold = F.col("bar")
    kth_lower_bound = F.nth_value(
        F.when(~is_owned, F.col("least")), offers, ignoreNulls=True
    )
    bounds = {
        "ceiling": F.sum("rest").over(customer_window),
        "bar": F.coalesce(kth_lower_bound.over(customer_window), F.lit(1)),
    }
    is_candidate = (upper_bound < threshold) & (
        upper_bound + F.col("lead") >= threshold
    )
    candidates = F.when(
        (upper_bound < threshold) & (F.size("ids") <= max_candidates), F.col("ids")
    )
    return (
        top_terms.groupBy(CUSTOMER, "product_id")
        .agg(
            F.sum("affinity").alias("least"),
            F.sum(F.col("affinity") - F.col("rest")).alias("lead"),
            F.max(F.when(_is_self_pair(), F.col("rest"))).alias("rest"),
        )
        .withColumns(bounds)
        .filter(is_owned | is_candidate)
        .withColumn(
            "ids",
            F.collect_list(F.when(~is_owned, F.col("product_id"))).over(
                customer_window
            ),
        )
        .filter(is_owned)
        .select(
            CUSTOMER,
            F.col("product_id").alias("owned_id"),
            candidates.alias("shortlist"),
        )
    )


def recommend(transactions: DataFrame, offers: int = DEFAULT_NUM_OFFERS) -> DataFrame:
    """Return the top ``offers`` unowned products per customer, breaking ties by lowest product id.

    A product's ``score`` is the sum of its affinities with every product the customer owns. Score
    bounds from each product's top affinities prune the candidates, and exact scores are computed
    only for those that remain. Scores are not shuffled as long as the affinities are small enough
    to broadcast. The partition count scales with the customer count, so task size stays bounded.
    """
    purchases = transactions.select(CUSTOMER, F.col("product_id").alias("owned_id"))
    owned = materialize(purchases.distinct())
    # Sort for memory locality: the join scans one product's affinities at a time.
    affinities = materialize(
        _compute_affinities(owned).sortWithinPartitions("owned_id")
    )

    k = max(offers, 1)
    size = 1 + CLOSEST_PER_OFFER * k
    top_affinities = materialize(_top_affinities(affinities, size))
    num_partitions = _estimate_scoring_partitions(owned, top_affinities)
    owned = materialize(
        _with_candidates(
            _build_score_terms(owned, top_affinities, num_partitions), k, size
        )
    )
    num_partitions += _estimate_scoring_partitions(
        owned.filter(F.isnull("shortlist")), affinities
    )

    rank_window = Window.partitionBy(CUSTOMER).orderBy(F.desc("score"), "product_id")
    return (
        _build_score_terms(owned, affinities, num_partitions)
        .filter(
            F.isnull("shortlist") | F.array_contains("shortlist", F.col("product_id"))
        )
        .groupBy(CUSTOMER, "product_id")
        .agg(
            F.sum("affinity").alias("score"),
            F.bool_or(_is_self_pair()).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
        .select(
            CUSTOMER,
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(F.col("place") <= offers)
    )


def store_offers(
    raw_transactions: DataFrame, path: str, table: str, offers: int = DEFAULT_NUM_OFFERS
) -> DataFrame:
    """Overwrite the recommendations catalog table, storing its files at ``path``."""
    return save_table(
        recommend(clean_transactions(raw_transactions), offers), table, path
    )
