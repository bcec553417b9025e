"""Row count, primary key and foreign key checks, run as queries since Parquet enforces none."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, inline, lit, when
from pyspark.sql.types import IntegralType

from touchline.functions.numbers import total
from touchline.operators.reshape import explode_structs, make_struct, union_all


class ForeignKey(NamedTuple):
    """A foreign key: every non-null ``child.column`` should occur in ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row (table_name, row_count) per table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def compare_row_counts(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """Return one row (table_name, actual, expected) per table with an expected row count."""
    return union_all(
        tables[name].agg(
            lit(name).alias("table_name"),
            F.count("*").alias("actual"),
            lit(count).cast("bigint").alias("expected"),
        )
        for name, count in expected.items()
    )


def row_counts_by(tables: Mapping[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Count rows grouped by the ``by`` columns across all tables, with one count column per table."""
    combined = union_all(
        df.select(*by, lit(name).alias("_in")) for name, df in tables.items()
    )
    return combined.groupBy(*by).agg(
        *[count_if(col("_in") == name).alias(name) for name in tables]
    )


def key_uniqueness(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Summarize row, distinct key and duplicate key counts in one row, treating null as a value."""
    return (
        df.groupBy(*key)
        .count()
        .agg(
            total("count").alias("row_count"),
            F.count("*").alias("unique_keys"),
            count_if(col("count") > 1).alias("repeated_keys"),
        )
        .withColumn("is_unique", col("repeated_keys") == 0)
    )


def constraint_violations(
    df: DataFrame, key: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row (rule, column_name, violations) per primary key or required column constraint.

    'unique' counts the duplicate rows after the first for each key, and 'not_null' counts nulls.
    """
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("_rows"),
        *[count_if(col(name).isNull()).alias(name) for name in required_cols],
    )
    is_null_key = col(key).isNull()
    violations = {
        ("unique", key): when(~is_null_key, col("_rows") - 1),
        ("not_null", key): when(is_null_key, col("_rows")),
    } | {("not_null", name): col(name) for name in required_cols}
    report = [
        make_struct(rule=rule, column_name=column, violations=total(count))
        for (rule, column), count in violations.items()
    ]
    return key_counts.agg(array(report).alias("report")).select(inline("report"))


def join_coverage(
    df: DataFrame, indicator_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the total and ``unmatched`` (null ``indicator_col``) rows of a left join result."""
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        count_if(col(indicator_col).isNull()).alias("unmatched"),
    )


def orphan_counts(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, ForeignKey],
    weights: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row (link, row_count, null_keys, orphans, orphan_keys) per foreign key.

    Child and parent values are counted in one aggregation instead of joined, so each table is
    scanned once for all its foreign keys, and skewed values or duplicate parent keys add no cost.
    ``weights`` maps each pre-aggregated table to its row count column.
    """
    ref_counts = [
        F.sum(when(col("link") == fk_id, col("weight"))).alias(f"uses_{fk_id}")
        for fk_id in range(len(foreign_keys))
    ]
    value_counts = (
        _stack_key_values(tables, list(foreign_keys.values()), weights or {})
        .groupBy("domain", "number", "text")
        .agg(bool_or(col("link").isNull()).alias("known"), *ref_counts)
    )
    is_null_key = col("number").isNull() & col("text").isNull()
    is_orphan = ~is_null_key & ~col("known")

    def build_summary(name: str, ref_count: Column) -> Column:
        return make_struct(
            link=name,
            row_count=total(ref_count),
            null_keys=total(when(is_null_key, ref_count)),
            orphans=total(when(is_orphan, ref_count)),
            orphan_keys=F.count(when(is_orphan, ref_count)),
        )

    report = [
        build_summary(name, col(f"uses_{fk_id}"))
        for fk_id, name in enumerate(foreign_keys)
    ]
    return value_counts.agg(array(report).alias("report")).select(inline("report"))


def _stack_key_values(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    weights: Mapping[str, str],
) -> DataFrame:
    """Union parent and child key values, indexed by parent column and, for children, foreign key."""
    parent_keys = list(
        dict.fromkeys((fk.parent, fk.parent_column) for fk in foreign_keys)
    )
    key_specs_by_table = defaultdict(list)
    for parent_id, (table, column) in enumerate(parent_keys):
        key_specs_by_table[table].append((parent_id, column, None))
    for fk_id, fk in enumerate(foreign_keys):
        parent_id = parent_keys.index((fk.parent, fk.parent_column))
        key_specs_by_table[fk.child].append((parent_id, fk.column, fk_id))

    def build_key_struct(
        df: DataFrame, parent_id: int, column: str, fk_id: int | None
    ) -> Column:
        is_integral = isinstance(df.schema[column].dataType, IntegralType)
        return make_struct(
            domain=parent_id,
            number=(col(column) if is_integral else lit(None)).cast("bigint"),
            text=(lit(None) if is_integral else col(column)).cast("string"),
            link=lit(fk_id).cast("int"),
        )

    return union_all(
        tables[table].select(
            explode_structs(
                build_key_struct(tables[table], *spec) for spec in key_specs
            ),
            (col(weights[table]) if table in weights else lit(1)).alias("weight"),
        )
        for table, key_specs in key_specs_by_table.items()
    )
