"""File system helpers and temporary folders on the cluster's shared storage.

Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession

_to_release: ContextVar[list[str]] = ContextVar("working folders")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _to_release.get([]).append(path)
    return path


@contextmanager
def releasing_working_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary folders this thread created inside the block. Write all results before exiting."""
    temp_paths: list[str] = []
    token = _to_release.set(temp_paths)
    try:
        yield
    finally:
        _to_release.reset(token)
        for path in temp_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every machine of the cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def write_folder(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite `path` with `rows` and write a `_SUCCESS` marker, even if the cluster disables markers."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        "partitionOverwriteMode": "static",
    }
    rows.write.options(**options).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the folders in `parent` that have a `_SUCCESS` marker."""
    fs, marker_glob = _resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_folder(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    first, second = (
        fs.makeQualified(path)
        for fs, path in (
            _resolve_hadoop_path(spark, one),
            _resolve_hadoop_path(spark, other),
        )
    )
    return first.equals(second)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in the folder `path`, or return an empty list if it does not exist."""
    fs, entry_glob = _resolve_hadoop_path(spark, f"{path}/*")
    return [status.getPath().getName() for status in fs.globStatus(entry_glob) or ()]


def get_folder_sizes(spark: SparkSession, pattern: str) -> Counter[str]:
    """Return the total size in bytes of the files matching `pattern`, keyed by parent folder name."""
    fs, file_glob = _resolve_hadoop_path(spark, pattern)
    sizes = Counter()
    for status in fs.globStatus(file_glob) or ():
        sizes[status.getPath().getParent().getName()] += status.getLen()
    return sizes


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, so that local, HDFS and object-store paths work alike."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so a later join broadcasts
    the table only if it really is small.
    """
    return _write_and_read(rows, new_temp_path(rows.sparkSession, label))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage. Unlike `materialise`, this also preserves partitioning and row order."""
    checkpoint_dir = _get_checkpoint_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationState:
    """The materialised state of an iterative job. Each iteration's output replaces the previous one."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_temp_path(spark, label)
        self._steps = count()
        self._latest: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialise and return `rows`, deleting the previous iteration saved by this instance."""
        path = f"{self._folder}/step-{next(self._steps)}"
        saved_df = _write_and_read(rows, path)
        if self._latest is not None:
            fs, previous_path = _resolve_hadoop_path(self._spark, self._latest)
            fs.delete(previous_path, True)
        self._latest = path
        return saved_df
