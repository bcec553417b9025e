"""Helpers for building small tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline import crosscheck
from touchline.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Return the result of ``arrow_table`` as a DataFrame."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'name string, n int'."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_physical_plan(df: DataFrame) -> str:
    """Return the query's physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. It may select from the reference queries by name."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(crosscheck.inline_dependencies(sql)).fetchall()


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that ignores floating-point noise."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, with a rounding tolerance for doubles."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` returns in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(data_type).lower() for data_type in expected.types]
        assert df.columns == expected.columns
        assert [dtype for _, dtype in df.dtypes] == [
            _SPARK_TYPE_NAMES.get(t, t) for t in duckdb_types
        ]
        assert_same_rows(df, expected.fetchall())
