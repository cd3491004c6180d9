"""Storage-independent access to a run's source tables."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import is_on_or_before
from tillroll.sources.schemas import ARRIVAL_DATE_COLUMN, enforce_schema


class Sources:
    """Source tables by name. Each is loaded and validated against its declared schema on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read tables stored as `<folder>/<table>.parquet`, each a single file or a folder of files."""
        return cls(
            lambda table_name: _read_parquet(spark, f"{folder}/{table_name}.parquet")
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Sources:
        """Read tables registered in the catalog as `<namespace>.<table>`."""
        return cls(lambda table_name: spark.table(f"{namespace}.{table_name}"))

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name not in self._opened:
            self._opened[table_name] = enforce_schema(
                table_name, self._open_table(table_name)
            )
        return self._opened[table_name]

    def whole(self, table_name: str) -> DataFrame:
        """Validate the table's schema and return all its columns, including undeclared ones."""
        df = self._open_table(table_name)
        enforce_schema(table_name, df)
        return df

    def scans_received_after(self, day: date | None) -> DataFrame:
        """Return scans received after `day` or with a null `received_at`. Return all scans if `day` is None.

        Spark cannot skip files using a `timestamp_ntz` filter, so the `received_on` partition column, if present, is
        also filtered to enable partition pruning.
        """
        scans_df = self.whole("customer_scans")
        if day is not None:
            scans_df = scans_df.where(
                F.col("received_at").isNull()
                | ~is_on_or_before(F.col("received_at"), day)
            )
            if ARRIVAL_DATE_COLUMN in scans_df.columns:
                scans_df = scans_df.where(
                    F.col(ARRIVAL_DATE_COLUMN).isNull()
                    | (F.col(ARRIVAL_DATE_COLUMN) > day)
                )
        return enforce_schema("customer_scans", scans_df)

    def as_of(self, day: date) -> Sources:
        """Return a point-in-time view of the tables at the end of `day`.

        Rows with a later or null `created_at` are dropped, and later redemption timestamps are set to null.
        """

        def read_snapshot(table_name: str) -> DataFrame:
            df = self[table_name]
            if "created_at" in df.columns:
                df = df.where(is_on_or_before(F.col("created_at"), day))
            redemption_cols = [
                name for name in df.columns if name.endswith("_redeem_date_time")
            ]
            return df.withColumns(
                {
                    name: F.when(is_on_or_before(F.col(name), day), F.col(name))
                    for name in redemption_cols
                }
            )

        return Sources(read_snapshot)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled").lower() == "true":
        return df
    # With NTZ inference disabled, Spark would read local timestamps as instants, so set the schema explicitly.
    column_ddls = (
        f"`{name}` {'timestamp_ntz' if dtype == 'timestamp' else dtype}"
        for name, dtype in df.dtypes
    )
    return spark.read.schema(", ".join(column_ddls)).parquet(path)


# The input of every job: a folder of Parquet tables, "catalog:<namespace>", or an existing `Sources` instance.
Source = str | os.PathLike | Sources
CATALOG_PREFIX = "catalog:"


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Resolve `source` to a `Sources` instance."""
    if isinstance(source, Sources):
        return source
    location = os.fspath(source)
    if location.startswith(CATALOG_PREFIX):
        return Sources.from_catalog(spark, location.removeprefix(CATALOG_PREFIX))
    return Sources.from_folder(spark, location)


def read_stream(
    spark: SparkSession, schema: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in `folder` as a stream with the given `schema`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)
