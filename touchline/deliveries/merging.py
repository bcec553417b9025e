"""Detect changes between delivered and stored matches, and upsert the latest versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from touchline.deliveries import lines
from touchline.deliveries.lines import LINE_VERSION_COLUMNS, MATCHES_FILE
from touchline.deliveries.loading import QUARANTINE_TABLE
from touchline.operators.joins import join_lookup
from touchline.operators.reshape import changed_cells, latest_per_key, make_struct
from touchline.sources.buckets import match_bucket
from touchline.sources.schemas import EDITION_COLUMNS, SCHEMAS
from touchline.sources.scratch import workspace
from touchline.sources.store import TableStore, collect_bucket_ids

_MATCHES_TABLE = "match_results"
_DETAIL_COLUMNS = [name for name in SCHEMAS[_MATCHES_TABLE].names if name != "match_no"]


def _parse_delivered_matches(feed_lines: DataFrame) -> DataFrame:
    return lines.parse_valid_lines(feed_lines, MATCHES_FILE).filter(
        col("match_no").isNotNull()
    )


def detect_match_changes(matches: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Diff stored matches against each edition's latest match file, even if it fails validation."""
    match_lines = feed_lines.filter(col("file_name") == MATCHES_FILE)
    latest_deliveries = latest_per_key(
        match_lines, EDITION_COLUMNS, ["issued_at", "delivery_id"]
    ).select(*EDITION_COLUMNS, "delivery_id")
    join_keys = [*EDITION_COLUMNS, "match_no"]
    compare_columns = [name for name in _DETAIL_COLUMNS if name not in EDITION_COLUMNS]
    delivered_df = _parse_delivered_matches(
        join_lookup(
            match_lines, latest_deliveries, latest_deliveries.columns, "left_semi"
        )
    )
    stored_df = join_lookup(matches, latest_deliveries, EDITION_COLUMNS, "left_semi")
    new_df = latest_per_key(delivered_df, join_keys, ["line_no"]).select(
        *join_keys, struct(compare_columns).alias("new")
    )
    old_df = stored_df.select(*join_keys, struct(compare_columns).alias("old"))

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "withdrawn")
        .otherwise("revised")
    )
    row_level_change = array(
        make_struct(column_name="*", old_value=None, new_value=None)
    )
    changes = when(change_type != "revised", row_level_change).otherwise(
        changed_cells(col("old"), col("new"), compare_columns)
    )
    return (
        old_df.join(new_df, join_keys, "full_outer")
        .select(*join_keys, change_type.alias("change_type"), inline(changes))
        .select(*join_keys, "column_name", "change_type", "old_value", "new_value")
    )


def resolve_latest_matches(stored_df: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Return the latest version of each match, with its ``action`` relative to the stored row.

    Each row retains the ``LINE_VERSION_COLUMNS`` of its source line (null if never delivered).
    Pass the result back as ``stored_df`` so late-arriving older deliveries cannot overwrite it.
    ``is_stored`` indicates whether the latest version was already stored.
    """

    def select_versions(df: DataFrame, is_stored: bool) -> DataFrame:
        version_columns = [name for name in LINE_VERSION_COLUMNS if name in df.columns]
        details = struct(_DETAIL_COLUMNS).alias("details")
        return df.select(
            "match_no", details, *version_columns, lit(is_stored).alias("is_stored")
        )

    candidates = select_versions(
        _parse_delivered_matches(feed_lines), False
    ).unionByName(select_versions(stored_df, True), allowMissingColumns=True)
    order_columns = [*LINE_VERSION_COLUMNS, "is_stored"]
    merged_df = candidates.groupBy("match_no").agg(
        max_by(struct("details", *order_columns), struct(*order_columns)).alias(
            "newest"
        ),
        first(when(col("is_stored"), col("details")), ignorenulls=True).alias("before"),
    )
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == col("newest.details"), "unchanged")
        .otherwise("updated")
    )
    version_exprs = [col("newest")[name].alias(name) for name in order_columns]
    return merged_df.select(
        "match_no", "newest.details.*", action.alias("action"), *version_exprs
    )


def upsert_matches(
    matches: DataFrame, feed_lines: DataFrame, target: str
) -> TableStore:
    """Upsert deliveries into the target's ``match_results``, initializing it from ``matches``.

    Only buckets containing a newer match version are rewritten. Invalid lines and lines without
    a match number are appended to the quarantine table unless already present.
    """
    store = TableStore(matches.sparkSession, target)
    bucket = match_bucket(store)
    run_id = lit(store.version + 1)

    def write_matches(merged_df: DataFrame) -> None:
        store.replace_buckets(
            _MATCHES_TABLE,
            merged_df.drop("is_stored").withColumn("run", run_id),
            bucket,
        )

    if _MATCHES_TABLE in store:
        candidate_buckets = collect_bucket_ids(
            _parse_delivered_matches(feed_lines), bucket
        )
        with workspace(store.spark) as materialize:
            merged_df = materialize(
                resolve_latest_matches(
                    store.read_buckets(_MATCHES_TABLE, candidate_buckets), feed_lines
                )
            )
            write_matches(
                merged_df.filter(
                    bucket.isin(
                        *collect_bucket_ids(merged_df.filter("NOT is_stored"), bucket)
                    )
                )
            )
    else:
        write_matches(resolve_latest_matches(matches, feed_lines))

    missing_key_reason = when(col("match_no").isNull(), "match_no is missing")
    parsed_df = lines.parse_lines(feed_lines, MATCHES_FILE)
    rejected_df = lines.select_quarantine_rows(
        parsed_df.withColumn("reason", coalesce("reason", missing_key_reason))
    )
    if QUARANTINE_TABLE in store:
        rejected_df = rejected_df.join(store[QUARANTINE_TABLE], "line_id", "left_anti")
    store.append(QUARANTINE_TABLE, rejected_df)
    store.commit()
    return store


def read_merge_result(store: TableStore) -> DataFrame:
    """Return the merged matches with their delivery ID and the latest merge's ``action``."""
    action = when(col("run") == store.version, col("action")).otherwise("unchanged")
    return store[_MATCHES_TABLE].select(
        *SCHEMAS[_MATCHES_TABLE].names, action.alias("action"), "delivery_id"
    )
