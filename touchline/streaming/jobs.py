"""Streaming job definitions. Each reuses the batch logic, so streaming and batch results match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64

from touchline.deliveries import lines
from touchline.deliveries.loading import QUARANTINE_TABLE
from touchline.functions.columns import not_null, sums
from touchline.measures.teams import all_time_records
from touchline.model import player_facts, team_facts
from touchline.model.dimensions import with_match_columns
from touchline.model.goal_facts import fact_goals
from touchline.model.repairs import repair_goals, repair_matches
from touchline.operators.joins import join_lookup, semi_join
from touchline.operators.reshape import latest_per_key
from touchline.sources.buckets import match_bucket, upsert
from touchline.sources.concurrency import run_concurrently
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import workspace
from touchline.sources.store import TableStore, repartition_by_bucket
from touchline.streaming.runner import StreamJob

_NUM_SUMMARY_BUCKETS = 16


def _add_counts(
    store: TableStore, table_name: str, counts: DataFrame, key_columns: Sequence[str]
) -> None:
    """Add a batch's counts to the stored totals, bucketed by a hash of the first key column."""
    sum_exprs = sums(*counts.drop(*key_columns).columns)
    bucket_expr = pmod(xxhash64(key_columns[0]), lit(_NUM_SUMMARY_BUCKETS))
    upsert(
        store,
        table_name,
        counts,
        bucket_expr,
        lambda df: df.groupBy(*key_columns).agg(*sum_exprs),
    )


def build_delivery_ingest_job(feed_lines: DataFrame, target: str) -> StreamJob:
    """Build a job that appends valid lines to each file's typed table and quarantines the rest."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        batch_tables = {
            name: lines.to_typed_rows(batch_df, file)
            for file, name in lines.FILE_TABLES.items()
        }
        batch_tables[QUARANTINE_TABLE] = lines.find_invalid_lines(batch_df)
        run_concurrently(
            store.spark,
            batch_tables,
            lambda name: store.append(name, batch_tables[name]),
        )

    return StreamJob(feed_lines, target, process_batch)


def build_match_stats_job(feed_lines: DataFrame, target: str) -> StreamJob:
    """Build a job that upserts the latest issued statistics per match and team into ``match_stats``."""

    def get_latest_stats(df: DataFrame) -> DataFrame:
        return latest_per_key(df, team_facts.SIDE_KEY, lines.LINE_VERSION_COLUMNS)

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        updates_df = (
            lines.parse_valid_lines(batch_df, lines.STATS_FILE)
            .filter(not_null(*team_facts.SIDE_KEY))
            .select(
                *team_facts.SIDE_KEY,
                *team_facts.TEAM_STATISTICS,
                *lines.LINE_VERSION_COLUMNS
            )
        )
        upsert(store, "match_stats", updates_df, match_bucket(store), get_latest_stats)

    return StreamJob(feed_lines, target, process_batch)


def goal_timing(
    goals: DataFrame, fixes: DataFrame, matches: DataFrame, target: str
) -> StreamJob:
    """Build a job that appends repaired goals to ``fact_goals``.

    It also maintains goal counts per edition and minute bucket in ``goal_timing``.
    """
    key_columns = (*EDITION_COLUMNS, "minute_bucket")

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        facts = store.append("fact_goals", fact_goals(repair_goals(batch_df, fixes)))
        histogram = (
            with_match_columns(facts, matches, how="left")
            .groupBy(*key_columns)
            .agg(
                count("*").alias("goals"),
                count_if("is_own_goal").alias("own_goals"),
                count_if("is_extra_time").alias("extra_time_goals"),
            )
        )
        _add_counts(store, "goal_timing", histogram, key_columns)

    return StreamJob(goals, target, process_batch)


def build_player_facts_job(
    attack: DataFrame, defence: DataFrame, target: str
) -> StreamJob:
    """Build a job that maintains ``fact_player_match`` from two independently arriving feeds.

    An unmatched row is emitted immediately and must be retracted when its counterpart arrives,
    which a stream-stream join cannot do. Instead, raw rows are appended to ``sheets``, and the
    facts are recomputed for the matches in each batch. Rows with a null ``match_no`` can never
    join, so they are only appended.
    """
    table_name = "fact_player_match"

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        bucket_expr = match_bucket(store)
        updates_df = batch_df.filter(not_null("match_no"))
        affected_buckets = store.append_to_buckets("sheets", updates_df, bucket_expr)
        raw_stats = store.read_buckets("sheets", affected_buckets)
        with workspace(store.spark) as materialize:
            if table_name in store:
                match_keys = materialize(updates_df.select("match_no").distinct())
                unchanged_facts = join_lookup(
                    store.read_buckets(table_name, affected_buckets),
                    match_keys,
                    ["match_no"],
                    "left_anti",
                )
                affected_stats = materialize(
                    semi_join(raw_stats, match_keys, ["match_no"])
                )
                facts = player_facts.merge_player_stats(affected_stats).unionByName(
                    repartition_by_bucket(unchanged_facts, bucket_expr)
                )
            else:
                facts = player_facts.merge_player_stats(raw_stats)
            # Skip the shuffle: the merge output is partitioned by match range, like the buckets.
            store.replace_buckets(table_name, facts, bucket_expr, gathered=True)
        store.append(
            table_name,
            player_facts.build_unpaired_facts(
                batch_df.filter(col("match_no").isNull())
            ),
        )

    return StreamJob(
        player_facts.union_player_stats(attack, defence), target, process_batch
    )


def team_records(match_results: DataFrame, fixes: DataFrame, target: str) -> StreamJob:
    """Build a job that maintains each team's all-time record in ``team_records``."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        team_results = team_facts.with_result_columns(
            team_facts.unpivot_sides(repair_matches(batch_df, fixes))
        )
        _add_counts(store, "team_records", all_time_records(team_results), ["team"])

    return StreamJob(match_results, target, process_batch)
