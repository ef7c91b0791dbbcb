"""Run the message and clickstream jobs to completion on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.database import Database
from tallyhouse.sources.incremental import BatchLog
from tallyhouse.sources.tables import read_table, stream_table, table_path
from tallyhouse.sources.workspace import new_run_dir
from tallyhouse.streaming import publish
from tallyhouse.streaming.bounces import LandingBouncesPipeline
from tallyhouse.streaming.daily_sales import DailySalesPipeline
from tallyhouse.streaming.ingest import MessageIngestPipeline

DATABASE_URL_SETTING = "spark.tallyhouse.sales.url"


def stream_landing_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session and bounce counts per landing page from the pageview stream."""
    pipeline = LandingBouncesPipeline(spark, new_run_dir(spark, "landing_bounces"))
    pipeline.start(
        stream_table(spark, data_dir, "website_pageviews")
    ).awaitTermination()
    return pipeline.read()
