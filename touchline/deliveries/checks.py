"""Pre-load data quality checks for deliveries: row counts, primary keys and type conformance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    size,
    when,
)
from pyspark.sql.types import DataType, StringType

from touchline.deliveries import lines
from touchline.deliveries.lines import FILE_SCHEMAS, FILE_TABLES
from touchline.functions.csv_fields import extract_field, parse_field
from touchline.operators.reshape import make_struct, union_all
from touchline.sources.schemas import SOURCE_TABLES


def count_file_lines(
    feed_lines: DataFrame, delivery_key: Sequence[str] = ("delivery_id",)
) -> DataFrame:
    """Return line counts for each of a delivery's three expected files.

    Each row reports whether the file is ``present``, its ``actual`` data line count, and the
    maximum (``expected``) and minimum (``lowest_expected``) row counts declared on its lines.
    """

    def build_file_stats(file_name: str) -> Column:
        in_file = col("file_name") == file_name
        declared_count = when(in_file, col("expected_rows"))
        return make_struct(
            file_name=file_name,
            present=bool_or(in_file),
            actual=count_if(in_file & lines.is_data_line()),
            expected=F.max(declared_count).cast("bigint"),
            lowest_expected=F.min(declared_count),
        )

    file_stats = array(
        [build_file_stats(file_name) for file_name in FILE_TABLES]
    ).alias("files")
    return (
        feed_lines.groupBy(*delivery_key)
        .agg(file_stats)
        .select(*delivery_key, inline("files"))
    )


def row_count_manifest(feed_lines: DataFrame) -> DataFrame:
    """Reconcile actual and declared row counts to detect missing or truncated files."""
    actual = col("actual")
    expected = col("expected")
    status = (
        when(~col("present"), "missing")
        .when(expected.isNull(), "undeclared")
        .when(actual == expected, "ok")
        .when(actual < expected, "short")
        .otherwise("long")
    )
    return count_file_lines(feed_lines).select(
        "delivery_id", "file_name", actual, expected, status.alias("status")
    )


def key_violations(
    feed_lines: DataFrame, delivery_key: Sequence[str] = ("delivery_id",)
) -> DataFrame:
    """Return null or duplicate primary keys among the valid lines of each file."""
    keys = union_all(
        lines.parse_valid_lines(feed_lines, file_name).select(
            *delivery_key, "file_name", "line_no", col(primary_key).alias("key_value")
        )
        for file_name, table in FILE_TABLES.items()
        if (primary_key := SOURCE_TABLES[table].primary_key)
    )
    rule = when(col("key_value").isNull(), "not_null").when(
        col("line_count") > 1, "unique"
    )
    return (
        keys.groupBy(*delivery_key, "file_name", "key_value")
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line"))
        .select(
            *delivery_key,
            "file_name",
            rule.alias("rule"),
            "key_value",
            "line_count",
            "first_line",
        )
        .filter(col("rule").isNotNull())
    )


def type_conformance(
    feed_lines: DataFrame,
    type_overrides: Mapping[tuple[str, str], DataType] | None = None,
) -> DataFrame:
    """Count occurrences of each raw value that cannot be parsed as its column's type.

    ``type_overrides`` maps (file name, column) to a type to check instead of the declared one.
    """

    def find_invalid_values(file_name: str) -> DataFrame:
        schema = FILE_SCHEMAS[file_name]
        fields = col("fields")
        type_checks = []
        for position, field in enumerate(schema):
            data_type = (type_overrides or {}).get(
                (file_name, field.name), field.dataType
            )
            if not isinstance(data_type, StringType):
                value = parse_field(get(fields, position), data_type)
                type_checks.append(when(value.isNull(), position))
        failed_position = col("position")
        return (
            lines.split_lines(feed_lines, file_name)
            .filter(size(fields) == len(schema))
            .withColumn("position", explode(array(type_checks)))
            .select(
                "file_name",
                get(lit(schema.names), failed_position).alias("column_name"),
                extract_field(fields, failed_position).alias("value"),
            )
            .filter(col("value").isNotNull())
        )

    return (
        union_all(map(find_invalid_values, FILE_SCHEMAS))
        .groupBy("file_name", "column_name", "value")
        .agg(count("*").alias("n"))
    )
