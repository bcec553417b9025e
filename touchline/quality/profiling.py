"""Column profiling of the raw data, used to choose data types and repairs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, when

from touchline.functions.numbers import AMOUNT_TYPE, safe_divide, total
from touchline.model.team_facts import TEAM_STATISTICS
from touchline.model.terms import ATTACK_METRICS, DEFENCE_METRICS
from touchline.operators.integrity import row_counts
from touchline.operators.reshape import (
    count_values,
    create_literal_df,
    make_struct,
    stack_columns,
)
from touchline.sources.tables import Tables

CATEGORY_COLUMNS = {
    "players": ("playing_role",),
    "match_results": ("match_type", "group_name", "result_in"),
    "goals": ("half", "goal_type"),
    "player_totals": ("player_position",),
}

MEASURE_COLUMNS = {
    "players": ("player_age",),
    "match_results": ("htg", "atg"),
    "goals": ("minute",),
    "match_stats": TEAM_STATISTICS,
    "attack_stats": (*ATTACK_METRICS, "bcm"),
    "defence_stats": DEFENCE_METRICS,
}


def category_profile(
    tables: Tables, columns: Mapping[str, Sequence[str]] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return the frequency of each exact value per column, flagging null and blank as ``is_missing``."""
    table_counts = row_counts({name: tables[name] for name in columns})
    return (
        count_values(stack_columns(tables, columns))
        .join(table_counts, "table_name")
        .select(
            "table_name",
            "column_name",
            "value",
            "n",
            safe_divide("n", "row_count").alias("share"),
            coalesce(trim("value") == "", lit(True)).alias("is_missing"),
        )
    )


def numeric_profile(
    tables: Tables, columns: Mapping[str, Sequence[str]] = MEASURE_COLUMNS
) -> DataFrame:
    """Return the null, zero and exact distinct counts, range and mean of each column.

    All statistics come from one histogram, which needs a single shuffle for any number of columns.
    """
    histogram = count_values(stack_columns(tables, columns, AMOUNT_TYPE))
    # Add a zero-count row per column so that columns of empty tables still appear in the result.
    placeholder_rows = [
        make_struct(table_name=table, column_name=name, value=None, n=0)
        for table, names in columns.items()
        for name in names
    ]
    value, n = col("value"), col("n")
    return (
        histogram.unionByName(
            create_literal_df(histogram.sparkSession, placeholder_rows)
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(n).alias("row_count"),
            total(when(value.isNull(), n)).alias("null_count"),
            total(when(value == 0, n)).alias("zero_count"),
            count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            safe_divide(F.sum(value * n), F.sum(when(value.isNotNull(), n))).alias(
                "mean_value"
            ),
        )
    )
