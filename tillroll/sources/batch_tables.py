"""Partitioned Parquet tables that are updated incrementally in numbered batches.

Each batch writes its rows to its own folder, then commits by writing a manifest of the *runs* (one folder each) that
make up every partition. An uncommitted batch is invisible to readers, and rewriting a batch number supersedes the
previous attempt. Writes are therefore idempotent: batches can be retried and replayed without data loss or duplicates.

The cost of a batch is proportional to what it changes. It reads and rewrites only the affected partitions, where it
compacts the most recent runs. An older run is included only once the newer runs together reach its size. This module
never overwrites or deletes data; `list_superseded_folders` returns the folders that are no longer read.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.ranking import top_rows
from tillroll.sources.folders import (
    get_folder_sizes,
    list_folder,
    read_text,
    write_text,
)

BUCKETS = 16
RUNS_PER_MERGE = 4

_PARTITION_COLUMN = "partition"
_MANIFEST_FILE = "_contents.json"

Transform = Callable[[DataFrame], DataFrame]
# Maps each partition to its runs as (folder, size in bytes), oldest first.
_Runs = dict[str, list[tuple[str, int]]]


class Partitioning(NamedTuple):
    """A partitioning scheme, defined by a SQL expression that gives each row a non-null partition number."""

    sql: str = "0"

    @classmethod
    def by_hash(
        cls, columns: Sequence[str], num_buckets: int = BUCKETS
    ) -> "Partitioning":
        return cls(f"pmod(xxhash64({', '.join(columns)}), {num_buckets})")

    @classmethod
    def by_time(cls, column: str, days: int) -> "Partitioning":
        return cls(f"floor(unix_date(cast({column} AS date)) / {days})")

    def number(self) -> Column:
        return F.expr(self.sql)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition numbers in `df`. The result is bounded by the bucket count or date range."""
        return [
            partition for (partition,) in df.select(self.number()).distinct().collect()
        ]


class _Manifest(NamedTuple):
    batch: int
    folder: str
    schema: dict
    partitioning: str
    runs: _Runs


class BatchLog:
    """An append-only table. `fold` reduces the rows of runs during compaction and must preserve their semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning = Partitioning(),
        fold: Transform | None = None,
    ):
        self.partitioning = partitioning
        self._spark = spark
        self._path = path
        self._fold = fold or (lambda df: df)

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch number, or None if there is none."""
        manifest = _read_manifest(self._spark, self._path, before)
        return manifest and manifest.batch

    def read(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the committed rows, optionally limited to batches below `before` and to the given `partitions`."""
        manifest = _read_manifest(self._spark, self._path, before)
        if manifest is None:
            raise FileNotFoundError(f"{self._path} holds no finished batch")
        selected_partitions = (
            manifest.runs if partitions is None else map(str, partitions)
        )
        runs = (
            run
            for partition in selected_partitions
            for run in manifest.runs.get(partition, [])
        )
        return self._load(runs, StructType.fromJson(manifest.schema))

    def append(self, df: DataFrame, batch: int) -> None:
        """Write `df` as batch number `batch`, which must be a new batch or a replay of the latest one."""
        latest_batch = self.last_batch()
        previous_manifest = _read_manifest(self._spark, self._path, before=batch)
        if latest_batch is not None and batch < latest_batch:
            raise ValueError(
                f"{self._path} is already at batch {latest_batch} and cannot go back to {batch}"
            )
        if (
            previous_manifest
            and previous_manifest.partitioning != self.partitioning.sql
        ):
            raise ValueError(
                f"{self._path} is partitioned by {previous_manifest.partitioning}, not by {self.partitioning.sql}"
            )
        attempts = [
            attempt
            for batch_id, attempt, _ in _list_batch_folders(self._spark, self._path)
            if batch_id == batch
        ]
        folder = f"{batch:012d}-{max(attempts, default=0) + 1}"

        runs = dict(previous_manifest.runs if previous_manifest else {})
        runs_to_compact = []
        for partition, new_runs in self._write(df, f"{folder}/new").items():
            partition_runs = runs.get(partition, []) + new_runs
            keep_count = _runs_to_keep([size for _, size in partition_runs])
            runs[partition], runs_to_compact = (
                partition_runs[:keep_count],
                runs_to_compact + partition_runs[keep_count:],
            )
        if runs_to_compact:
            compacted_df = self._fold(self._load(runs_to_compact, df.schema))
            for partition, compacted_runs in self._write(
                compacted_df, f"{folder}/merged"
            ).items():
                runs[partition] += compacted_runs
        manifest = _Manifest(
            batch, folder, df.schema.jsonValue(), self.partitioning.sql, runs
        )
        write_text(
            self._spark,
            f"{self._path}/{folder}/{_MANIFEST_FILE}",
            json.dumps(manifest._asdict()),
        )

    def _write(self, df: DataFrame, folder: str) -> _Runs:
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, self.partitioning.number()
        ).hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._path}/{folder}"
        )
        sizes = get_folder_sizes(
            self._spark, f"{self._path}/{folder}/{_PARTITION_COLUMN}=*/*.parquet"
        )
        return {
            name.partition("=")[2]: [(f"{folder}/{name}", size)]
            for name, size in sizes.items()
        }

    def _load(self, runs: Iterable[tuple[str, int]], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{folder}" for folder, _ in runs)
        )


def _runs_to_keep(sizes: Sequence[int]) -> int:
    """Return how many of a partition's oldest runs skip compaction. Each row is rewritten about log(batches) times."""
    compaction_starts = (
        i
        for i in range(len(sizes) - RUNS_PER_MERGE + 1)
        if sizes[i] <= sum(sizes[i + 1 :])
    )
    return next(compaction_starts, len(sizes))


def _list_batch_folders(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """Return (batch, attempt, folder name) for each batch folder, latest first."""
    names = (
        name
        for name in list_folder(spark, path)
        if name.count("-") == 1 and name.replace("-", "").isdigit()
    )
    return sorted(((*map(int, name.split("-")), name) for name in names), reverse=True)


def _read_manifest(
    spark: SparkSession, path: str, before: int | None = None
) -> _Manifest | None:
    for batch, _, name in _list_batch_folders(spark, path):
        if (before is None or batch < before) and (
            manifest_json := read_text(spark, f"{path}/{name}/{_MANIFEST_FILE}")
        ):
            return _Manifest(**json.loads(manifest_json))
    return None


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of the table at `path` that are no longer needed for reads or to replay the latest batch."""
    latest_manifest = _read_manifest(spark, path)
    previous_manifest = latest_manifest and _read_manifest(
        spark, path, before=latest_manifest.batch
    )
    if not previous_manifest:
        return []
    referenced_folders = {
        run_path.partition("/")[0]
        for runs in previous_manifest.runs.values()
        for run_path, _ in runs
    }
    older_folders = (
        name
        for batch, _, name in _list_batch_folders(spark, path)
        if batch < previous_manifest.batch
    )
    return sorted(
        f"{path}/{name}" for name in older_folders if name not in referenced_folders
    )


class KeyedTable:
    """A table with one row per key, updated by upserts. Reads return each key's row from its latest batch.

    All rows for a key must map to the same partition. Readers do not need to specify `partitioning`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        self.partitioning = partitioning or Partitioning.by_hash(keys)
        self._keys = keys
        self._log = BatchLog(spark, path, self.partitioning, self._latest)

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch number, or None if there is none."""
        return self._log.last_batch(before)

    def read(
        self,
        before: int | None = None,
        partitions: Collection[int] | None = None,
        prefilter: Transform | None = None,
    ) -> DataFrame:
        """Read the current rows, or the snapshot prior to batch `before`, optionally limited to `partitions`.

        `prefilter` is applied before deduplicating by key, to reduce the shuffle. If it keeps one
        version of a key, it must also keep all later versions.
        """
        versions_df = self._log.read(before, partitions)
        return (
            self._latest(prefilter(versions_df) if prefilter else versions_df)
            .where(~F.col("_removed"))
            .drop("_batch", "_removed")
        )

    def upsert(self, df: DataFrame, batch: int, removed: str | None = None) -> None:
        """Upsert `df`, which must have at most one row per key. Keys whose `removed` column is true are deleted."""
        flagged_df = (
            df.withColumnRenamed(removed, "_removed")
            if removed
            else df.withColumn("_removed", F.lit(False))
        )
        self._log.append(
            flagged_df.withColumn("_batch", F.lit(batch).cast("bigint")), batch
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return top_rows(versions_df, self._keys, [F.desc("_batch")], 1).drop("rank")
