"""Incrementally update the published match model from accepted deliveries, by edition."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit

from touchline.deliveries.editions import ReloadPlan, first_load, stage_verdicts
from touchline.functions.columns import not_null
from touchline.functions.numbers import null_to_zero
from touchline.model import benchmarks, dimensions, goal_facts, team_facts
from touchline.operators.integrity import row_counts_by
from touchline.operators.reshape import union_all
from touchline.sources.buckets import edition_bucket
from touchline.sources.concurrency import run_concurrently
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import MaterializeFn, workspace
from touchline.sources.store import TableStore, collect_bucket_ids
from touchline.sources.tables import Tables

CHANGES_TABLE = "published_changes"

_COUNT_COLUMNS = ("old_rows", "new_rows", "added", "removed")


def republish_editions(
    tables: Tables, feed_lines: DataFrame, target: str
) -> TableStore:
    """Replace the published rows of each edition that has a newer accepted delivery.

    The first run starts with an initial load from ``tables``. The five published tables and the
    report of each edition's latest change are committed together, and only the buckets of
    reloaded editions are rewritten. Facts include edition columns, which goal fixes cannot change.
    """
    store = TableStore(feed_lines.sparkSession, target)
    bucket = edition_bucket(store, tables["match_results"])
    with workspace(store.spark) as materialize:
        if not store:
            initial_tables = _build_published_tables(first_load, tables, materialize)
            run_concurrently(
                store.spark,
                initial_tables,
                lambda name: store.replace_buckets(name, initial_tables[name], bucket),
            )
            store.commit()

        reload_plan = stage_verdicts(store, feed_lines)
        affected_buckets = collect_bucket_ids(reload_plan.editions, bucket)
        new = _build_published_tables(reload_plan.rows, tables, materialize)
        old = {name: store.read_buckets(name, affected_buckets) for name in new}

        def republish_table(name: str) -> None:
            refreshed_df = new[name].unionByName(reload_plan.others(old[name]))
            store.replace_buckets(name, refreshed_df, bucket, also=affected_buckets)

        run_concurrently(store.spark, new, republish_table)

    report = _changes(
        reload_plan,
        old,
        {name: store.read_buckets(name, affected_buckets) for name in new},
    )
    if CHANGES_TABLE in store:
        report = report.unionByName(reload_plan.others(store[CHANGES_TABLE]))
    store.replace(CHANGES_TABLE, report)
    store.commit()
    return store


def _build_published_tables(
    read_table: Callable[[str, Tables], DataFrame],
    tables: Tables,
    materialize: MaterializeFn,
) -> Tables:
    """Build the published tables, deriving each edition only from its own rows."""
    matches = materialize(read_table("match_results", tables))
    stats, goals = (
        read_table(name, tables).filter(not_null(*EDITION_COLUMNS))
        for name in ("match_stats", "goals")
    )
    sides = team_facts.with_result_columns(team_facts.unpivot_sides(matches))
    teams, venues = tables["teams"], tables["venues"]
    return {
        "dim_matches": dimensions.dim_matches(matches),
        "dim_podium": dimensions.dim_podium(matches),
        "fact_team_match": team_facts.team_matches(
            sides, materialize(stats), within=EDITION_COLUMNS
        ),
        "fact_goals": goal_facts.fact_goals(goals, keep=EDITION_COLUMNS),
        "edition_benchmarks": benchmarks.edition_benchmarks(matches, teams, venues),
    }


def _changes(reload_plan: ReloadPlan, old: Tables, new: Tables) -> DataFrame:
    """Count old, new, added and removed rows per reloaded edition and table (multiset diff)."""
    count_delta = col("new") - col("old")
    count_exprs = (
        "old",
        "new",
        greatest(count_delta, lit(0)),
        greatest(-count_delta, lit(0)),
    )
    diff_counts = union_all(
        row_counts_by({"old": old[name], "new": new[name]}, new[name].columns)
        .groupBy(*EDITION_COLUMNS, lit(name).alias("table_name"))
        .agg(
            *[
                F.sum(expr).alias(count_column)
                for expr, count_column in zip(count_exprs, _COUNT_COLUMNS)
            ]
        )
        for name in new
    )
    return (
        reload_plan.editions.withColumn("table_name", explode(lit(list(new))))
        .join(diff_counts, [*EDITION_COLUMNS, "table_name"], "left")
        .withColumns(
            {
                count_column: null_to_zero(count_column)
                for count_column in _COUNT_COLUMNS
            }
        )
    )
