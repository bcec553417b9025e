"""Load the ten source tables from CSV atomically."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, format_string, inline, length, lit
from pyspark.sql.types import LongType, StringType, StructField

from touchline.functions.numbers import total
from touchline.operators.integrity import compare_row_counts
from touchline.operators.reshape import make_struct, union_all
from touchline.quality.audits import source_constraints
from touchline.sources.concurrency import run_concurrently
from touchline.sources.csv_files import CsvFolder
from touchline.sources.schemas import SOURCE_TABLES
from touchline.sources.store import TableStore
from touchline.sources.tables import Tables


class LoadError(ValueError):
    """Raised when the source files are rejected. Previously loaded data is unchanged."""


def load_sources(csv: CsvFolder, target: str) -> TableStore:
    """Replace the tables in ``target`` with the contents of the CSV files."""
    store = TableStore.replacing(csv.spark, target)
    stage_sources(csv, store)
    store.commit()
    return store


def stage_sources(csv: CsvFolder, store: TableStore) -> None:
    """Stage the ten source tables and validate the staged data without committing.

    Raises ``LoadError`` on a malformed record, a type mismatch, a null or duplicate primary key,
    a missing name, or a row count mismatch. Tables with no declared row count are checked against
    the CSV record count and listed under ``undeclared_counts`` in the store's notes.
    """
    declared_counts = csv.declared_rows()
    csv_counts = {}

    def import_table(name: str) -> None:
        try:
            df, csv_counts[name] = csv.read(name)
            store.replace(name, df)
        except (
            FileNotFoundError,
            ValueError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            raise LoadError(f"{name} could not be imported: {error}") from error

    run_concurrently(csv.spark, SOURCE_TABLES, import_table)
    store.notes["undeclared_counts"] = sorted(
        csv_counts.keys() - declared_counts.keys()
    )

    counts_df = compare_row_counts(store, csv_counts | declared_counts)
    count_errors_df = counts_df.filter("actual != expected").select(
        format_string("%s has %d rows instead of %d", *counts_df.columns).alias("fault")
    )
    constraints_df = source_constraints(store)
    constraint_errors_df = constraints_df.filter("violations > 0").select(
        format_string("%s breaks %s on %s in %d rows", *constraints_df.columns).alias(
            "fault"
        )
    )
    error_messages = [
        row.fault for row in count_errors_df.unionByName(constraint_errors_df).collect()
    ]
    if error_messages:
        raise LoadError("; ".join(error_messages))


def column_totals(tables: Tables) -> DataFrame:
    """Return each source column's row count, null count, and sum of values or string lengths.

    Compare these control totals with the source system's to verify that a load is complete.
    """

    def build_column_stats(field: StructField) -> Column:
        value = amount = col(field.name)
        if isinstance(field.dataType, StringType):
            amount = length(value)
        elif isinstance(field.dataType, LongType):
            amount = value.cast("decimal(28,0)")
        return make_struct(
            column_name=field.name,
            row_count=count("*"),
            null_count=count("*") - count(value),
            total=total(amount).cast("decimal(38,2)"),
        )

    return union_all(
        tables[name]
        .agg(
            array([build_column_stats(field) for field in table.schema]).alias(
                "columns"
            )
        )
        .select(lit(name).alias("table_name"), inline("columns"))
        for name, table in SOURCE_TABLES.items()
    )
