"""``python -m tallyhouse.llm QUERY --data FOLDER --output PATH`` writes one query's result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm.queries import QUERIES
from tallyhouse.session import build_session
from tallyhouse.sources.tables import write_parquet


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one query using ``spark`` or a new session, write the result and print its first rows."""
    parser = argparse.ArgumentParser(prog="python -m tallyhouse.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="where to store the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(arguments)
    spark = spark or build_session(f"tallyhouse {options.query.__name__}")
    write_parquet(options.query(spark, options.data), options.output).show()


if __name__ == "__main__":
    main()
