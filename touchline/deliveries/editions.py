"""Reload entire editions from their latest accepted delivery."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from touchline.deliveries import checks, lines
from touchline.deliveries.loading import ROW_COUNT_COLUMNS
from touchline.functions.numbers import null_to_zero
from touchline.model.benchmarks import champion
from touchline.model.dimensions import with_match_columns
from touchline.model.repairs import repair_goals, repair_matches
from touchline.operators.integrity import row_counts_by
from touchline.operators.reshape import union_all
from touchline.sources.buckets import edition_bucket
from touchline.sources.concurrency import run_concurrently
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import materialize
from touchline.sources.store import TableStore, collect_bucket_ids
from touchline.sources.tables import Tables

VERDICTS_TABLE = "delivery_verdicts"

_DELIVERY_KEY = [*EDITION_COLUMNS, "delivery_id"]


def delivery_verdicts(feed_lines: DataFrame) -> DataFrame:
    """Validate deliveries, returning one row each with an ``accepted`` flag and its ``faults``.

    Errors are deduplicated by file and type, so the list stays small even if many lines fail.
    """

    def select_errors(df: DataFrame, message: Column) -> DataFrame:
        return df.select(
            *_DELIVERY_KEY, concat("file_name", lit(": "), message).alias("fault")
        )

    actual = col("actual")
    count_mismatch = (col("expected") != actual) | (col("lowest_expected") != actual)
    count_error = when(~col("present"), "missing").when(
        count_mismatch, "not as many rows as declared"
    )
    key_error = when(col("rule") == "unique", "repeated key").otherwise("missing key")
    parse_error = when(col("reason").isNotNull(), "malformed line")
    errors = union_all(
        [
            select_errors(
                checks.count_file_lines(feed_lines, _DELIVERY_KEY), count_error
            ),
            select_errors(checks.key_violations(feed_lines, _DELIVERY_KEY), key_error),
            *[
                select_errors(lines.parse_lines(feed_lines, file), parse_error)
                for file in lines.FILE_TABLES
            ],
        ]
    )
    return (
        feed_lines.groupBy(_DELIVERY_KEY)
        .agg(F.max("issued_at").alias("issued_at"))
        .unionByName(errors.filter(col("fault").isNotNull()), allowMissingColumns=True)
        .groupBy(_DELIVERY_KEY)
        .agg(
            F.max("issued_at").alias("issued_at"),
            (count("fault") == 0).alias("accepted"),
            sort_array(collect_set("fault")).alias("faults"),
        )
    )


def _select_latest_accepted(verdicts: DataFrame) -> DataFrame:
    """Return each edition's latest accepted delivery, if any, and its rejected delivery count."""
    sort_key = when(col("accepted"), struct("issued_at", "delivery_id"))
    return verdicts.groupBy(*EDITION_COLUMNS).agg(
        max_by("delivery_id", sort_key).alias("delivery_id"),
        count_if(~col("accepted")).alias("refused"),
    )


class ReloadPlan(NamedTuple):
    """The ``editions`` with a newer accepted delivery to apply, and the ``lines`` to load."""

    editions: DataFrame
    lines: DataFrame

    def rows(self, name: str, tables: Tables) -> DataFrame:
        """Return a table's delivered rows, with edition columns added and fixes applied."""
        file_name = next(
            file for file, table in lines.FILE_TABLES.items() if table == name
        )
        columns = [*lines.FILE_SCHEMAS[file_name].names, *EDITION_COLUMNS]
        return _apply_table_fixes(
            name, lines.parse_valid_lines(self.lines, file_name).select(columns), tables
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows of editions that are not being reloaded."""
        return rows.join(self.editions, list(EDITION_COLUMNS), "left_anti")


def stage_verdicts(store: TableStore, feed_lines: DataFrame) -> ReloadPlan:
    """Validate deliveries not yet accepted, stage their verdicts and return the reload plan.

    Commit the verdicts together with the reloaded rows, as they track what has been applied.
    """
    stored_verdicts = store.get(VERDICTS_TABLE)
    if stored_verdicts is None:
        store.replace(VERDICTS_TABLE, delivery_verdicts(feed_lines))
        new_verdicts = store[VERDICTS_TABLE]
    else:
        feed_lines = materialize(
            feed_lines.join(
                stored_verdicts.filter("accepted"), _DELIVERY_KEY, "left_anti"
            )
        )
        new_verdicts = materialize(delivery_verdicts(feed_lines))
        store.replace(
            VERDICTS_TABLE,
            new_verdicts.unionByName(
                stored_verdicts.join(new_verdicts, _DELIVERY_KEY, "left_anti")
            ),
        )
    latest_accepted = _select_latest_accepted(store[VERDICTS_TABLE]).select(
        _DELIVERY_KEY
    )
    editions = materialize(
        latest_accepted.join(new_verdicts, _DELIVERY_KEY, "left_semi")
    )
    return ReloadPlan(editions, feed_lines.join(editions, _DELIVERY_KEY, "left_semi"))


def refresh_editions(tables: Tables, feed_lines: DataFrame, target: str) -> DataFrame:
    """Reload editions with a newer accepted delivery and return a report on all editions.

    The target's matches, statistics and goals are initialized from ``first_load``. Later runs
    rewrite only the buckets of reloaded editions, so an already applied or late-arriving older
    delivery rewrites nothing. All tables are committed together.
    """
    store = TableStore(feed_lines.sparkSession, target)
    bucket = edition_bucket(store, tables["match_results"])
    reload_plan = stage_verdicts(store, feed_lines)
    affected_buckets = collect_bucket_ids(reload_plan.editions, bucket)

    def reload_table(name: str) -> None:
        existing_df = (
            store.read_buckets(name, affected_buckets)
            if name in store
            else first_load(name, tables)
        )
        refreshed_df = reload_plan.rows(name, tables).unionByName(
            reload_plan.others(existing_df)
        )
        store.replace_buckets(name, refreshed_df, bucket, also=affected_buckets)

    run_concurrently(store.spark, lines.FILE_TABLES.values(), reload_table)
    store.commit()
    editions = tables["match_results"].select(*EDITION_COLUMNS).distinct()
    return _build_refresh_report(
        store, editions, _select_latest_accepted(store[VERDICTS_TABLE])
    )


def first_load(name: str, tables: Tables) -> DataFrame:
    """Return a source table with fixes and edition columns (null for unknown matches)."""
    df = tables[name]
    if name != "match_results":
        df = with_match_columns(df, tables["match_results"], how="left")
    return _apply_table_fixes(name, df, tables)


def _apply_table_fixes(name: str, rows: DataFrame, tables: Tables) -> DataFrame:
    repair_fn = {"match_results": repair_matches, "goals": repair_goals}.get(name)
    return repair_fn(rows, tables["fixes"]) if repair_fn else rows


def _build_refresh_report(
    store: TableStore, editions: DataFrame, choices: DataFrame
) -> DataFrame:
    row_counts = row_counts_by(
        {count_column: store[name] for name, count_column in ROW_COUNT_COLUMNS.items()},
        EDITION_COLUMNS,
    )
    champions = (
        store["match_results"]
        .groupBy(*EDITION_COLUMNS)
        .agg(champion().alias("champion"))
    )
    count_exprs = [
        null_to_zero(name).alias(name)
        for name in ("refused", *ROW_COUNT_COLUMNS.values())
    ]
    return (
        editions.join(choices, list(EDITION_COLUMNS), "full_outer")
        .join(row_counts, list(EDITION_COLUMNS), "left")
        .join(champions, list(EDITION_COLUMNS), "left")
        .select(*EDITION_COLUMNS, "delivery_id", *count_exprs, "champion")
    )
