"""Tests for DataFrame operators against native joins, windows and hand-computed results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, when

from tests.support import assert_same_rows, get_final_plan, create_df, get_physical_plan
from touchline.operators import cleaning, integrity, joins, ranking, reconcile, reshape
from touchline.operators.chains import resolve_chains
from touchline.operators.skew import TASK_COLUMN, find_skewed_keys, copartition_by_range

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def repeated_keys(spark, value_col, key_counts):
    rows = [(*key, n % 50) for key, count in key_counts.items() for n in range(count)]
    return create_df(spark, f"id int, name string, {value_col} int", rows)


@pytest.fixture
def lopsided(spark):
    """Return two DataFrames with null join keys and keys skewed on either or both sides."""
    key_counts = {
        (1, "both"): (120, 90),
        (2, "left, one partner"): (200, 1),
        (3, "right, one partner"): (1, 200),
        (4, "left only"): (150, 0),
        (5, "right only"): (0, 150),
        (None, "no id"): (100, 100),
        (6, None): (3, 40),
        (7, "pair"): (1, 1),
        (8, "alone"): (1, 0),
        (9, "alone"): (0, 1),
    }
    left = repeated_keys(
        spark, "a", {key: counts[0] for key, counts in key_counts.items()}
    )
    right = repeated_keys(
        spark, "b", {key: counts[1] for key, counts in key_counts.items()}
    )
    return left, right


@pytest.mark.parametrize("rows_per_slice", [2, 30, 10_000])
@pytest.mark.parametrize(
    "join, how", [(joins.merge_same_grain, "full"), (joins.enrich, "left")]
)
def test_salted_joins_match_native_join(lopsided, join, how, rows_per_slice):
    left, right = lopsided
    salted_df = join(left, right, ["id", "name"], rows_per_slice)
    assert ("_left_slice" in get_physical_plan(salted_df)) == (rows_per_slice < 10_000)
    assert salted_df.columns == ["id", "name", "a", "b"]
    assert_same_rows(salted_df, left.join(right, ["id", "name"], how))


@pytest.mark.parametrize(
    "join, hot_key, rows",
    [
        (joins.merge_same_grain, 0, 399_999),
        (joins.merge_same_grain, None, 400_000),
        (joins.enrich, 0, 399_999),
    ],
)
def test_duplicate_rows_are_distributed_across_partitions(
    spark, settings, join, hot_key, rows
):
    settings(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    left = spark.range(300_000).toDF("key")
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    right = spark.range(0, 300_000, numPartitions=32).select(
        key.alias("key"), lit(1).alias("b")
    )
    joined_df = join(left, right, ["key"], rows_per_slice=1000)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == rows
    assert max(partition_sizes) < 100_000


def test_many_to_many_join_output_is_distributed_across_partitions(spark):
    left, right = (
        spark.range(5000).selectExpr("id div 5000 AS key", f"id AS {n}") for n in "ab"
    )
    joined_df = joins.merge_same_grain(left, right, ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5000**2 and max(partition_sizes) < 5000**2 / 3


@pytest.mark.parametrize("rows_per_slice", [30, 10_000])
def test_range_partitioned_merge_matches_full_join(lopsided, rows_per_slice):
    left, right = lopsided
    joined_df = joins.merge_same_grain(
        left, right, ["id", "name"], rows_per_slice, by_range=True
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left.join(right, ["id", "name"], "full"))


@pytest.mark.parametrize("rows_per_slice", [30, 10_000])
def test_range_partitioned_enrich_matches_left_join(lopsided, rows_per_slice):
    left, right = lopsided
    enriched_df = joins.enrich(
        left, right, ["id", "name"], rows_per_slice, by_range=True
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(enriched_df)
    assert_same_rows(enriched_df, left.join(right, ["id", "name"], "left"))


@pytest.mark.parametrize("number", ["id", "id % 100", "cast(NULL AS bigint)"])
def test_range_partitioning_scales_with_row_count_and_splits_skewed_ranges(
    spark, number
):
    df = spark.range(100_000).selectExpr(f"{number} AS number", "id")
    (partitioned_df,) = copartition_by_range([df], ["number", "id"], rows_per_task=2500)
    partition_sizes = [
        row["count"] for row in partitioned_df.groupBy(TASK_COLUMN).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 10_000


def test_finds_all_skewed_keys(spark):
    df = spark.range(1500 * 21).select((col("id") % 1500).alias("key"))
    assert find_skewed_keys({"rows": df}, ["key"], rows_per_slice=20).count() == 1500


def test_salt_bucket_counts_are_computed_per_input(lopsided):
    left, right = lopsided
    skewed_keys_df = find_skewed_keys(
        {"left": left, "right": right}, ["id"], rows_per_slice=20
    )
    expected = [
        (1, 6, 5),
        (2, 10, 1),
        (3, 1, 10),
        (4, 8, 1),
        (5, 1, 8),
        (6, 1, 2),
        (None, 5, 5),
    ]
    assert_same_rows(skewed_keys_df, expected)
    assert (
        find_skewed_keys({"left": left.distinct()}, ["id", "a"], rows_per_slice=20)
        is None
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_allows_aqe_skew_join_optimization(spark, settings, how):
    settings(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    df = spark.range(0, 20_000, numPartitions=8).select("id", key.alias("key"))
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    assert "skew=true" not in get_final_plan(df.join(lookup_df, "key", how))
    assert "skew=true" in get_final_plan(joins.join_lookup(df, lookup_df, ["key"], how))


def test_orphan_detection_ignores_null_keys_and_duplicate_parents(spark):
    df = create_df(
        spark,
        "n int, a string, b string",
        [(1, "x", "x"), (2, "?", "?"), (3, None, "?")],
    )
    parent_df = create_df(spark, "name string", [("x",), ("x",), (None,)])
    assert_same_rows(joins.find_orphan_rows(df, "a", parent_df), [(2, "?", "?")])
    assert_same_rows(
        joins.find_orphan_rows_any(df, {"bad_a": "a", "bad_b": "b"}, parent_df),
        [(2, "?", "?", True, True), (3, None, "?", False, True)],
    )


def test_aliases_replace_exact_matches_without_chaining(spark):
    df = create_df(
        spark, "a string, b string, c string", [("x", "y", "x"), ("x ", None, "y")]
    )
    aliases = [("team", "x", "y"), ("team", "y", "z"), ("other", "x ", "?")]
    aliases = create_df(spark, "kind string, wrong string, right string", aliases)
    result_df = cleaning.apply_aliases(df, ["c"], {"team": ["a", "b"]}, aliases)
    assert_same_rows(result_df, [("y", "z", "x"), ("x ", None, "y")])


def test_latest_per_key_preserves_entire_row_including_nulls(spark):
    rows = [(1, 1, 9, "old"), (1, 2, 1, "tie"), (1, 2, 2, None), (None, 1, 1, "no key")]
    versions_df = create_df(spark, "key int, day int, line int, value string", rows)
    assert_same_rows(
        reshape.latest_per_key(versions_df, ["key"], ["day", "line"]), rows[2:]
    )


@pytest.fixture
def scores(spark):
    rng = Random(3)
    groups = [0] * 400 + [rng.randrange(1, 40) for _ in range(800)]
    rows = [(group, n, rng.randrange(-2, 9)) for n, group in enumerate(groups)]
    rng.shuffle(rows)
    return create_df(spark, "grp int, id int, score int", rows)


@pytest.mark.parametrize("rows_per_window", [20, 100_000])
def test_running_totals_match_native_window(scores, settings, rows_per_window):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    window = Window.partitionBy("grp").orderBy("score", "id")
    amounts = {"position": lit(1), "total": col("score")}
    assert_same_rows(
        ranking.with_running_totals(
            scores, ["grp"], ["score", "id"], amounts, rows_per_window
        ),
        scores.select("*", row_number().over(window), F.sum("score").over(window)),
    )


def test_rank_scores_matches_native_rank(scores):
    rank = F.rank().over(Window.partitionBy("grp").orderBy(desc("score")))
    expected = scores.select("grp", "score", rank).distinct()
    assert_same_rows(ranking.rank_scores(scores, ["grp"], ["score"]), expected)


def test_top_k_handles_ties_and_limits_before_shuffle(spark):
    df = create_df(
        spark, "g int, name string, n int", zip([1] * 4, "abcd", (5, 3, 3, 1))
    )
    without_ties_df = ranking.top_k(df, 2, [desc("n"), "name"])
    with_ties_df = ranking.top_k(df, 2, [desc("n")], per=["g"], keep_ties=True)
    assert_same_rows(without_ties_df.select("name", "place"), [("a", 1), ("b", 2)])
    assert_same_rows(
        with_ties_df.select("name", "place"), [("a", 1), ("b", 2), ("c", 2)]
    )
    assert "TakeOrderedAndProject" in get_physical_plan(without_ties_df)
    assert "2, Partial" in get_physical_plan(with_ties_df)


def test_group_leaders_break_ties_by_name(spark):
    df = create_df(spark, "g int, name string, n int", zip([1] * 3, "baZ", (5, 5, 1)))
    assert_same_rows(
        ranking.get_group_leaders(df, ["g"], "name", "n"), [(1, 5, "a", 2)]
    )
    assert_same_rows(
        ranking.get_group_leaders(df, ["g"], "name", "n", lowest=True), [(1, 1, "Z", 1)]
    )


def test_constraint_violations_count_duplicates_and_nulls(spark):
    rows = [(1, "a"), (1, None), (1, "c"), (2, "d"), (None, "e"), (None, None)]
    assert_same_rows(
        integrity.constraint_violations(
            create_df(spark, "id int, name string", rows), "id", ["name"]
        ),
        [("unique", "id", 2), ("not_null", "id", 2), ("not_null", "name", 2)],
    )


def test_orphan_counts_check_each_foreign_key_independently(spark):
    tables = {
        "child": create_df(
            spark, "a int, b int, n int", [(1, 1, 10), (2, 2, 3), (2, None, 4)]
        ),
        "first": create_df(spark, "id int", [(1,), (1,), (None,)]),
        "second": create_df(spark, "id int", [(2,)]),
    }
    foreign_keys = {
        "a": integrity.ForeignKey("child", "a", "first", "id"),
        "b": integrity.ForeignKey("child", "b", "second", "id"),
    }
    unweighted_df = integrity.orphan_counts(tables, foreign_keys)
    weighted_df = integrity.orphan_counts(tables, foreign_keys, weights={"child": "n"})
    assert_same_rows(unweighted_df, [("a", 3, 0, 2, 1), ("b", 3, 1, 1, 1)])
    assert_same_rows(weighted_df, [("a", 17, 0, 7, 1), ("b", 17, 4, 10, 1)])


def test_only_full_reconciliation_detects_missing_null_and_duplicate_totals(spark):
    computed_df = create_df(spark, "key string, n int", [(key, 5) for key in "abcde"])
    control_rows = [("a", 5), ("b", 6), ("c", None), ("d", 5), ("d", 5), ("f", 1)]
    control_df = create_df(spark, "key string, n int", control_rows)
    assert_same_rows(
        reconcile.find_value_mismatches(computed_df, control_df, ["key"], "n"),
        [("b", 5, 6)],
    )
    assert_same_rows(
        reconcile.find_discrepancies(computed_df, control_df, ["key"], ["n"]),
        [
            ("b", "n", "differs", 5, 6),
            ("c", "n", "differs", 5, None),
            ("d", "*", "repeated_control", None, None),
            ("e", "*", "no_control", None, None),
            ("f", "*", "no_facts", None, None),
        ],
    )


def test_resolve_chains_matches_iterative_traversal(spark):
    rng = Random(5)
    long_chain = {n: n + 1 for n in range(300)}
    chain_with_cycle = {n: n + 1 for n in range(1000, 1040)} | {1040: 1030}
    random_graph = {n: rng.randrange(2000, 2220) for n in range(2000, 2200)}
    graphs = {
        "x": long_chain | chain_with_cycle | random_graph | {-1: -1},
        "y": {300: 0, -1: 5},
    }

    def traverse(edges, node):
        visited = []
        while node in edges and node not in visited:
            visited.append(node)
            node = edges[node]
        return (None, None, True) if node in visited else (node, len(visited), False)

    edges = [(kind, *edge) for kind, graph in graphs.items() for edge in graph.items()]
    resolved_df = resolve_chains(
        create_df(spark, "kind string, a int, b int", edges), "a", "b", ["kind"]
    )
    assert_same_rows(
        resolved_df,
        [(kind, src, *traverse(graphs[kind], src)) for kind, src, _ in edges],
    )
