"""Test helpers for building small DataFrames, reading tables without Spark and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitboard.sinks.versioned import VersionedTable
from tests.made_up import ARROW_SCHEMAS

_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def sample_tables_dir(scale_factor):
    """Return the sample tables directory for a scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_entries_df(spark, entries):
    """Create a log entries DataFrame from ``made_up.entry`` dicts."""
    schema = ARROW_SCHEMAS["log_entries"]
    spark_types = {
        pa.int64(): "bigint",
        pa.int32(): "int",
        pa.string(): "string",
        pa.timestamp("us"): "timestamp_ntz",
    }
    ddl = ", ".join(f"{field.name} {spark_types[field.type]}" for field in schema)
    rows = [
        [{"entry_id": i, **entry}[name] for name in schema.names]
        for i, entry in enumerate(entries)
    ]
    return create_df(spark, rows, ddl)


def with_row_counter(df):
    """Return an equivalent DataFrame and an accumulator incremented each time a row is computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def read_table_rows(tables_dir, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    assert _to_multiset(df.collect()) == _to_multiset(expected)


def run_sql(tables_dir, query):
    """Run a DuckDB query over a directory of Parquet tables and return its column types and rows."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        cursor = conn.execute(query)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in cursor.description]
        return [
            (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ], cursor.fetchall()


def assert_matches_sql(df, tables_dir, query):
    expected_dtypes, expected_rows = run_sql(tables_dir, query)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected_rows)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_at_commit(number):
    """Inject a failure at the given commit (1-based, across all tables) and expect the block to raise it."""
    original_commit, calls = VersionedTable.commit, []

    def failing_commit(table, *args):
        calls.append(table)
        if len(calls) == number:
            raise SimulatedCrash("stopped for the test")
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "commit", failing_commit)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def _to_multiset(rows):
    return Counter(_normalize_value(row) for row in rows)


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value
