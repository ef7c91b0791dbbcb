"""Incremental Parquet tables with idempotent, numbered loads."""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import create_local_relation

# Superseded files are retained for this many further loads, so in-flight reads can finish.
GRACE_LOADS = 6

_PERIOD_COLUMN = "period"


class BatchLog:
    """An append-only table partitioned by batch ID; a replayed batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one batch to its partition."""
        writer = df.select(self._schema.names).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self._folder(batch_id), mode="overwrite", partitionBy=list(partition_by)
        )

    def read(self) -> DataFrame:
        """Read all batches."""
        if not Folder(self._spark, self._path).exists():
            return create_local_relation(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .select(self._schema.names)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch_id={batch_id}"


class _Layer(NamedTuple):
    """The files that a single write produced for one period partition."""

    folder: str
    rows: int | None = None


@dataclass
class _Commit:
    """A table snapshot: the committed load ID ranges and each partition's layers, oldest first."""

    loads: list[list[int]] = field(default_factory=list)
    periods: dict[str, list[_Layer]] = field(default_factory=dict)

    def folders(self) -> set[str]:
        return {layer.folder for layers in self.periods.values() for layer in layers}


class _IncrementalTable:
    """A Parquet table partitioned by calendar period, with a commit log of its active directories.

    A load writes new directories before its commit, so partial loads are invisible and replayed
    loads are detected. Load IDs must increase, and concurrent writers are not supported.

    A writer deletes the directories and commits it created ``grace_loads`` loads after they are
    superseded. It never deletes those from an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: Column,
        grace_loads: int = GRACE_LOADS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._period = period.cast("string").alias(_PERIOD_COLUMN)
        self._commits = Folder(spark, f"{path}/_commits")
        self._made: set[str] = set()
        self._in_use: deque[set[str]] = deque(maxlen=grace_loads + 1)

    def has_load(self, load_id: int) -> bool:
        """Return whether the load has been committed."""
        return any(first <= load_id <= last for first, last in self._latest().loads)

    def last_load(self) -> int | None:
        """Return the ID of the latest committed load, or ``None`` if there are no commits."""
        return max(
            (int(name) for name in self._commits.names() if name.isdigit()),
            default=None,
        )

    def _latest(self) -> _Commit:
        if (load_id := self.last_load()) is None:
            return _Commit()
        data = json.loads(self._commits.read_text(str(load_id)))
        periods = {
            name: [*map(_Layer._make, layers)]
            for name, layers in data["periods"].items()
        }
        return _Commit(data["loads"], periods)

    def _begin(self, load_id: int) -> _Commit:
        """Start a pending commit for ``load_id`` from the latest snapshot."""
        commit = self._latest()
        if commit.loads and load_id < commit.loads[-1][1]:
            raise ValueError(
                f"load {load_id} comes after load {commit.loads[-1][1]} in {self._path}"
            )
        if commit.loads and load_id == commit.loads[-1][1] + 1:
            commit.loads[-1][1] = load_id
        else:
            commit.loads.append([load_id, load_id])
        return commit

    def _finish(self, load_id: int, commit: _Commit) -> None:
        self._commits.publish_text(
            str(load_id), json.dumps(asdict(commit), sort_keys=True)
        )
        self._made.add(commit_path := f"_commits/{load_id}")
        folders = commit.folders()
        self._in_use.append(
            {commit_path, *folders, *(name.split("/")[0] for name in folders)}
        )
        table_dir = Folder(self._spark, self._path)
        for name in self._made.difference(*self._in_use):
            table_dir.remove(name)
            self._made.remove(name)

    def _read(self, layers: Iterable[_Layer]) -> DataFrame:
        if paths := [f"{self._path}/{layer.folder}" for layer in layers]:
            return self._spark.read.schema(self._schema).parquet(*paths)
        return create_local_relation(self._spark, [], self._schema)

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.to(self._schema).select("*", self._period)

    def _write(self, load_id: int, df: DataFrame) -> dict[str, _Layer]:
        """Write a new load directory and return the layer for each non-empty partition."""
        load_dir = f"load-{load_id}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{load_dir}", partitionBy=_PERIOD_COLUMN)
        layers = {
            entry.partition("=")[2]: _Layer(f"{load_dir}/{entry}")
            for entry in Folder(self._spark, f"{self._path}/{load_dir}").names()
            if entry.startswith(f"{_PERIOD_COLUMN}=")
        }
        self._made |= {load_dir, *(layer.folder for layer in layers.values())}
        return layers


class UpsertTable(_IncrementalTable):
    """A copy-on-write table of small partitions (e.g. aggregates); loads rewrite those affected."""

    def read(self) -> DataFrame:
        """Read the table as of the latest committed load."""
        return self._read(layer for (layer,) in self._latest().periods.values())

    def upsert(
        self,
        load_id: int,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by ``changes`` with ``merge(existing_rows, changes)``.

        ``changes`` must have one row per key, and is evaluated twice.
        """
        if self.has_load(load_id):
            return
        commit = self._begin(load_id)
        # Only partition values are collected, so the size is bounded by the number of periods.
        if affected := [
            row[_PERIOD_COLUMN]
            for row in changes.select(self._period).distinct().collect()
        ]:
            if existing := [
                layer for period in affected for layer in commit.periods.pop(period, [])
            ]:
                changes = merge(self._read(existing), changes)
            written = self._write(
                load_id, self._labelled(changes).hint("rebalance", _PERIOD_COLUMN)
            )
            commit.periods |= {period: [layer] for period, layer in written.items()}
        self._finish(load_id, commit)


class LayeredTable(_IncrementalTable):
    """A large merge-on-read table; each load appends its changes as a new layer per partition.

    A layer is compacted into the previous one once it is half as large, so both the number of
    rewrites per row and the number of layers per partition are logarithmic.
    """

    def read(self, start: str = "", end: str | None = None) -> DataFrame:
        """Read all layers of the partitions from ``start`` to ``end`` inclusive, unmerged."""
        periods = self._latest().periods
        selected_periods = [
            period for period in periods if start <= period <= (end or period)
        ]
        return self._read(
            layer for period in selected_periods for layer in periods[period]
        )

    def read_combined(
        self, key: str, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read one row per ``key``, merging only changed keys. A key must not span partitions."""
        partitions = self._latest().periods.values()
        base_df = self._read(layers[0] for layers in partitions)
        if not (
            delta_layers := [layer for layers in partitions for layer in layers[1:]]
        ):
            return base_df
        changes = self._read(delta_layers)
        merged_df = combine(base_df.join(changes, key, "semi").unionByName(changes))
        return base_df.join(changes, key, "anti").unionByName(merged_df)

    def append(
        self,
        load_id: int,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Append ``changes`` (one row per key). ``combine`` merges rows by key on compaction."""
        if self.has_load(load_id):
            return
        commit, to_compact = self._begin(load_id), []
        for period, layer in self._write_counted(load_id, changes).items():
            layers, candidates = commit.periods.setdefault(period, []), [layer]
            while layers and layers[-1].rows <= 2 * sum(
                candidate.rows for candidate in candidates
            ):
                candidates.append(layers.pop())
            (to_compact if len(candidates) > 1 else layers).extend(candidates)
        if to_compact:
            for period, layer in self._write_counted(
                load_id, combine(self._read(to_compact))
            ).items():
                commit.periods[period].append(layer)
        commit.periods = {
            period: layers for period, layers in commit.periods.items() if layers
        }
        self._finish(load_id, commit)

    def _write_counted(self, load_id: int, df: DataFrame) -> dict[str, _Layer]:
        layers = self._write(load_id, self._labelled(df))
        row_counts = self._read(layers.values()).groupBy(self._period).count().collect()
        return {
            period: layers[period]._replace(rows=count) for period, count in row_counts
        }
