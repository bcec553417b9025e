"""Union, unpivot and aggregation helpers, each making a single pass over its input."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def make_struct(**fields: object) -> Column:
    """Build a struct of named fields, treating non-column values as literals."""
    return struct([lit(value).alias(name) for name, value in fields.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a select expression that yields one row per struct, with its fields as columns."""
    return inline(array(*structs))


def create_literal_df(spark: SparkSession, structs: Iterable[Column]) -> DataFrame:
    """Create a small DataFrame from literal structs."""
    return spark.range(0, 1, numPartitions=1).select(explode_structs(structs))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown through a projection copies the expression into the filter once per
    reference. A single-row generator blocks the pushdown while staying in the same codegen stage.
    """
    return rows.select("*", explode_structs([make_struct(**columns)]))


def stack_columns(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]],
    value_type: str = "string",
) -> DataFrame:
    """Unpivot the listed columns of each table into (table_name, column_name, value) rows."""
    return union_all(
        tables[table_name]
        .select([col(name).cast(value_type) for name in column_names])
        .unpivot([], list(column_names), "column_name", "value")
        .select(lit(table_name).alias("table_name"), "column_name", "value")
        for table_name, column_names in columns.items()
    )


def count_values(stacked_df: DataFrame) -> DataFrame:
    """Count the frequency ``n`` of each value per column in the output of ``stack_columns``."""
    return stacked_df.groupBy("table_name", "column_name", "value").agg(
        count("*").alias("n")
    )


def count_by_band(
    rows: DataFrame,
    band: Column,
    labels: Sequence[str],
    group_cols: Sequence[str] = (),
    **counts: Column
) -> DataFrame:
    """Count the rows that meet each condition per band, with zeros for empty bands.

    Returns ``group_cols``, ``band``, ``band_order``, the counts, and the group total ``all_rows``.
    """
    band_structs = [
        make_struct(
            band=label,
            band_order=order,
            **{
                name: count_if((col("_band") == label) & condition)
                for name, condition in counts.items()
            },
        )
        for order, label in enumerate(labels, 1)
    ]
    return (
        rows.withColumn("_band", band)
        .groupBy(*group_cols)
        .agg(array(band_structs).alias("bands"), count("*").alias("all_rows"))
        .select(*group_cols, inline("bands"), "all_rows")
    )


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the highest version per key, using partial aggregation before the shuffle."""
    payload = struct([name for name in rows.columns if name not in key_cols])
    latest_df = rows.groupBy(*key_cols).agg(
        max_by(payload, struct(*version_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*")


def changed_cells(old: Column, new: Column, columns: Sequence[str]) -> Column:
    """Diff two structs into an array of (column_name, old_value, new_value) for changed fields.

    The comparison is null-safe, and the reported values are cast to strings.
    """
    changes = [
        when(
            ~old[name].eqNullSafe(new[name]),
            make_struct(
                column_name=name,
                old_value=old[name].cast("string"),
                new_value=new[name].cast("string"),
            ),
        )
        for name in columns
    ]
    return array_compact(array(changes))
