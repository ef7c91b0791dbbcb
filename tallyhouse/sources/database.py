"""JDBC access to relational databases: partitioned reads and idempotent inserts."""

import logging
import os
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import is_local_mode

log = logging.getLogger(__name__)

INSERT_BATCH_SIZE = 1_000
JDBC_CLASS_SETTING = "spark.tallyhouse.jdbc.class"

# Credentials are read from environment variables to keep them out of process listings.
CREDENTIAL_ENV_VARS = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from all executors.

    ``properties`` holds the ``user``, ``password`` and optionally the JDBC ``driver`` class, which
    is required for jars added with ``--jars`` or ``--packages`` as Java does not discover them.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    attempts: int = 3
    retry_seconds: float = 5.0

    @classmethod
    def configured(
        cls, spark: SparkSession, url: str, jdbc_class: str | None = None
    ) -> "Database":
        """Create a ``Database`` for ``url`` with credentials from environment variables."""
        props = {
            key: os.environ.get(env_var) for key, env_var in CREDENTIAL_ENV_VARS.items()
        }
        props["driver"] = jdbc_class or spark.conf.get(JDBC_CLASS_SETTING, None)
        return cls(
            spark,
            url,
            {key: value for key, value in props.items() if value is not None},
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database that opens no port and is private to this JVM."""
        if not is_local_mode(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; give a JDBC URL"
            )
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if name := properties.remove("driver"):
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            connection = (
                loader.loadClass(name).newInstance().connect(self.url, properties)
            )
            if connection is None:
                raise ValueError(f"{name} does not take this kind of URL")
        else:
            connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def check_connection(self) -> None:
        """Test the connection with retries; raise ``ConnectionError`` if all attempts fail."""
        for attempt in range(1, self.attempts + 1):
            try:
                with self._connection():
                    return
            except Py4JJavaError as error:
                if attempt == self.attempts:
                    raise ConnectionError(
                        f"no answer after {attempt} attempts"
                    ) from error
                log.warning("no answer from the database on attempt %d", attempt)
                time.sleep(self.retry_seconds)

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the connection's current schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            tables = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            return tables.next()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table with lowercased column names. Filters are pushed down to the database.

        If ``split_by`` names a numeric, date or timestamp column, the read is partitioned on it.
        """
        reader = self._reader().options(dbtable=table, fetchsize=INSERT_BATCH_SIZE)
        if split_by is not None:
            bounds_query = (
                f"SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}"
            )
            bounds = self._reader().option("query", bounds_query).load()
            low, high = bounds.select(
                [F.col(c).cast("string") for c in bounds.columns]
            ).first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by, lowerBound=low, upperBound=high
                )
                reader = reader.option("numPartitions", self.max_connections)
        df = reader.load()
        return df.toDF(*(name.lower() for name in df.columns))

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches. Each task's rows are committed in a single transaction."""
        target_columns = self._reader().option("dbtable", table).load().columns
        (
            df.withColumnsRenamed({name.lower(): name for name in target_columns})
            .write.format("jdbc")
            .options(url=self.url, dbtable=table, **self.properties)
            .options(batchsize=INSERT_BATCH_SIZE, numPartitions=self.max_connections)
            .save(mode="append")
        )

    def append_new(
        self, df: DataFrame, table: str, existing_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Insert rows whose key is not in ``existing_df``, a lazy read of the target table.

        A task lost just after committing is retried and violates the primary key. The next
        attempt re-reads the existing keys and inserts only the rows that are still missing.
        """
        for attempt in range(1, self.attempts + 1):
            try:
                self.append(df.join(existing_df, list(keys), "anti"), table)
                return
            except (Py4JJavaError, PySparkException):
                if attempt == self.attempts:
                    raise
                log.warning(
                    "insert into %s failed on attempt %d", table, attempt, exc_info=True
                )
                time.sleep(self.retry_seconds)
