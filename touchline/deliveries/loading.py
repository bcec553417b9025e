"""Load delivered files into typed tables in strict (per-file) or permissive (per-line) mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from touchline.deliveries import lines
from touchline.deliveries.checks import count_file_lines
from touchline.functions.numbers import null_to_zero
from touchline.sources.store import TableStore

QUARANTINE_TABLE = "quarantine"

# Maps each typed table to its row count column in reports.
ROW_COUNT_COLUMNS = {
    "match_results": "match_rows",
    "match_stats": "stat_rows",
    "goals": "goal_rows",
}

_FILE_KEY = ["delivery_id", "file_name"]


def load_report(feed_lines: DataFrame) -> DataFrame:
    """Report each delivered file's invalid line count and whether a strict load accepts it."""
    error_summary = (
        lines.find_invalid_lines(feed_lines)
        .groupBy(_FILE_KEY)
        .agg(count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
    )
    is_valid = col("first_bad_line").isNull()
    return (
        count_file_lines(feed_lines)
        .filter("present")
        .join(error_summary, _FILE_KEY, "left")
        .select(
            *_FILE_KEY,
            col("actual").alias("data_lines"),
            null_to_zero("bad_lines").alias("bad_lines"),
            "first_bad_line",
            when(is_valid, "loaded").otherwise("refused").alias("status"),
            when(is_valid, col("actual")).otherwise(0).alias("loaded_rows"),
        )
    )


def load_strict(feed_lines: DataFrame, target: str) -> TableStore:
    """Overwrite the three typed tables from fully valid files, and write ``load_report``."""
    store = TableStore(feed_lines.sparkSession, target)
    store.replace("load_report", load_report(feed_lines))
    rejected_files = store["load_report"].filter(col("status") == "refused")
    accepted_lines = feed_lines.join(rejected_files, _FILE_KEY, "left_anti")
    store.replace_all(
        {
            table: lines.to_typed_rows(accepted_lines, file)
            for file, table in lines.FILE_TABLES.items()
        }
    )
    store.commit()
    return store


def load_permissive(feed_lines: DataFrame, file_name: str, target: str) -> TableStore:
    """Overwrite one typed table with its valid lines, and the quarantine table with the rest."""
    store = TableStore(feed_lines.sparkSession, target)
    store.replace_all(
        {
            lines.FILE_TABLES[file_name]: lines.to_typed_rows(feed_lines, file_name),
            QUARANTINE_TABLE: lines.select_quarantine_rows(
                lines.parse_lines(feed_lines, file_name)
            ),
        }
    )
    store.commit()
    return store
