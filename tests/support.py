"""Test helpers for building source tables and comparing results."""

import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.definitions import load_definition, with_dependencies
from tillroll.sources import folders
from tillroll.sources.schemas import SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def make_scan(
    scan_id,
    customer_id,
    time,
    response=1,
    total="10",
    retailer="1",
    mall=1,
    **extra_fields,
):
    """Build a `customer_scans` row."""
    return {
        "id": scan_id,
        "customer_id": customer_id,
        "created_at": time and parse_timestamp(time),
        "response": response,
        "bill_total": total,
        "retailer_id": retailer,
        "mall_id": mall,
        **extra_fields,
    }


def make_store(store_id, name="Alder", categories="[1]", mall=1):
    """Build a `retailers` row."""
    return {
        "id": store_id,
        "retailer_name": name,
        "mall_id": mall,
        "retailer_category_id": categories,
    }


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    assert all(row.keys() <= SCHEMAS[table_name].keys() for row in rows)
    return pa.Table.from_pylist(rows, schema)


def write_tables(source_dir, **rows_by_table):
    assert rows_by_table.keys() <= SCHEMAS.keys()
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            Path(source_dir) / f"{table_name}.parquet",
        )
    return str(source_dir)


def run_sql(query, source_dir):
    """Run a DuckDB query over the source tables in `source_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{source_dir}/{table_name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    doubles_last = sorted(
        range(table.num_columns),
        key=lambda index: table.schema.types[index] == pa.float64(),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in doubles_last
        ],
    )


def index_by_key(df, key="customerId"):
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_tables_equal(actual_df, expected):
    """Assert that columns, types and rows match, ignoring row order and allowing floating-point error."""
    actual = actual_df.toArrow()
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql_definition(actual_df, name, source_dir):
    assert_tables_equal(actual_df, run_sql(load_definition(name), source_dir))


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    with settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ), redirect_stdout(StringIO()) as out:
        df.explain()
    return out.getvalue()


def assert_scalable_plan(df):
    """Assert no cross joins, row-wise Python UDFs or single-partition shuffles (except of partial aggregates)."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Exchange SinglePartition.*\n(?!.*Aggregate)", plan)


@contextmanager
def every_step_distributed():
    """Run `assert_scalable_plan` on every intermediate table written within the context."""
    original_write = folders._write_and_read

    def check_and_write(df, path):
        assert_scalable_plan(df)
        return original_write(df, path)

    with patch.object(folders, "_write_and_read", check_and_write):
        yield


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given files so that any attempt to load them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"spoilt for the test")
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == b"spoilt for the test"
        path.write_bytes(content)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid time zone conversion of naive timestamps."""
    names, dtypes = zip(*(column.split() for column in schema.split(", ")))
    arrow_types = {**ARROW_TYPES, "double": pa.float64(), "boolean": pa.bool_()}
    columns = [
        pa.array([row[index] for row in rows], arrow_types[dtype])
        for index, dtype in enumerate(dtypes)
    ]
    return spark.createDataFrame(pa.table(columns, names=names), schema)


def query_rows(query, source_dir):
    """Return the sorted rows of a query, which may select from `kept_scans` and `store_purchases`."""
    return collect_sorted_rows(
        run_sql(with_dependencies(f"-- uses: store_purchases\n{query}"), source_dir)
    )


def exact_page_rank(edges, damping=0.85):
    """Compute PageRank for (origin, destination, weight) edges by solving the linear system directly."""
    node_index = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for origin, destination, weight in edges:
        weights[node_index[destination], node_index[origin]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
            ),
        )
    )
