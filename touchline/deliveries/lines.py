"""Parse delivered lines into typed rows. Each line is validated independently, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, get, size, when
from pyspark.sql.types import StringType

from touchline.functions.csv_fields import extract_field, parse_field, split_line
from touchline.operators.reshape import evaluate_once, union_all
from touchline.sources.schemas import SCHEMAS, drop_edition_columns

MATCHES_FILE = "matches.csv"
STATS_FILE = "match_stats.csv"
GOALS_FILE = "goals.csv"

# Maps each file in a delivery to its source table.
FILE_TABLES = {
    MATCHES_FILE: "match_results",
    STATS_FILE: "match_stats",
    GOALS_FILE: "goals",
}
FILE_SCHEMAS = {
    file: drop_edition_columns(SCHEMAS[table]) for file, table in FILE_TABLES.items()
}

# Ordering columns that determine the latest version of a line. Arrival time is ignored.
LINE_VERSION_COLUMNS = ("issued_at", "delivery_id", "line_no", "line_id")

_HEADER_LINE = 1


def is_data_line() -> Column:
    """Return a predicate that excludes header lines, which are never parsed."""
    return col("line_no") != _HEADER_LINE


def split_lines(feed_lines: DataFrame, file_name: str) -> DataFrame:
    """Split the data lines of ``file_name`` into ``fields``, null where quoting is malformed."""
    data_lines = feed_lines.filter((col("file_name") == file_name) & is_data_line())
    return evaluate_once(data_lines, fields=split_line(col("line")))


def parse_lines(feed_lines: DataFrame, file_name: str) -> DataFrame:
    """Parse the data lines of ``file_name`` into typed columns, mapping fields by position.

    ``reason`` holds the first validation error, or null if the line is valid.
    """
    schema = FILE_SCHEMAS[file_name]
    fields = col("fields")
    reason = when(fields.isNull(), "broken quoting").when(
        size(fields) != len(schema),
        format_string(f"field count is %d instead of {len(schema)}", size(fields)),
    )
    string_columns, numeric_columns = {}, {}
    for position, field in enumerate(schema):
        if isinstance(field.dataType, StringType):
            string_columns[field.name] = extract_field(fields, position)
        else:
            raw_value = get(fields, position)
            numeric_columns[field.name] = parse_field(raw_value, field.dataType)
            cast_failed = col(field.name).isNull() & (raw_value != "")
            reason = reason.when(
                cast_failed, f"{field.name} is no {field.dataType.simpleString()}"
            )
    typed_df = evaluate_once(split_lines(feed_lines, file_name), **numeric_columns)
    validated_df = evaluate_once(typed_df, reason=reason).withColumns(string_columns)
    return validated_df.select(*feed_lines.columns, *schema.names, "reason")


def parse_valid_lines(feed_lines: DataFrame, file_name: str) -> DataFrame:
    """Parse the data lines of ``file_name`` and drop the invalid ones."""
    return (
        parse_lines(feed_lines, file_name).filter(col("reason").isNull()).drop("reason")
    )


def to_typed_rows(feed_lines: DataFrame, file_name: str) -> DataFrame:
    """Return valid lines as typed table rows, with line and delivery IDs for lineage."""
    columns = FILE_SCHEMAS[file_name].names
    return parse_valid_lines(feed_lines, file_name).select(
        "line_id", "delivery_id", *columns
    )


def select_quarantine_rows(parsed_df: DataFrame) -> DataFrame:
    """Select the lines that failed validation, with their raw text and rejection ``reason``."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "line_id", "delivery_id", "file_name", "line_no", "line", "reason"
    )


def find_invalid_lines(feed_lines: DataFrame) -> DataFrame:
    """Return the quarantine rows for all three file types."""
    return union_all(
        select_quarantine_rows(parse_lines(feed_lines, file)) for file in FILE_TABLES
    )
