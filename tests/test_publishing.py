"""Tests for the outputs that batch jobs persist in addition to their return values."""

from collections import ChainMap

import pyarrow.parquet as pq
import pytest

from tests.small_cup import EDITION
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan
from touchline import crosscheck
from touchline.model.benchmarks import create_benchmark_table
from touchline.model.queries import fact_player_match, slice_player_facts
from touchline.model.star import PUBLISHED_OBJECTS, Model
from touchline.plans import pages, publish, queries
from touchline.sources.schemas import SOURCE_TABLES
from touchline.sources.store import TableStore
from touchline.sources.tables import ParquetFolder


def test_publish_replaces_existing_tables_with_star_schema(spark, odd_dir, tmp_path):
    target = str(tmp_path / "star")
    stale_store = TableStore(spark, target)
    stale_store.replace_all(
        {"team_totals": spark.range(1), "fact_goals": spark.range(1)}
    )
    stale_store.commit()
    stale_store.register()
    stale_store.export()
    reader_session = spark.newSession()
    unmanaged_file = tmp_path / "star/team_totals/notes.txt"
    assert reader_session.table("fact_goals").count() == 1
    unmanaged_file.write_text("someone else's")
    queries.publish_star_schema(spark, odd_dir, target)

    assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]
    assert set(TableStore(spark, target)) == set(PUBLISHED_OBJECTS)
    for name in PUBLISHED_OBJECTS:
        expected_sql = crosscheck.inline_dependencies(f"SELECT * FROM {name}")
        assert_matches_sql(reader_session.table(name), expected_sql, odd_dir)
        exported_rows = pq.read_table(f"{target}/{name}").to_pylist()
        assert_same_rows([row.values() for row in exported_rows], spark.table(name))
    findings = TableStore(spark, f"{target}-findings")
    audit_sql = crosscheck.statement("foreign_key_audit")
    assert_matches_sql(findings["foreign_key_audit"], audit_sql, odd_dir)
    is_unique = dict(
        findings["dimension_grain"].select("table_name", "is_unique").collect()
    )
    assert is_unique["dim_matches"] and not is_unique["dim_players"]


def test_repair_source_tables_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        queries.repair_source_tables(spark, odd_dir, str(tmp_path))
        for name in ("repaired_goals", "repaired_matches"):
            stored_df = TableStore(spark, tmp_path)[name]
            assert_matches_sql(stored_df, crosscheck.statement(name), odd_dir)


def test_validation_stores_counts_offending_rows_and_views(spark, odd_dir, tmp_path):
    report = queries.transform_and_validate(spark, odd_dir, str(tmp_path))
    store = TableStore(spark, tmp_path)
    assert set(dict(store["source_row_counts"].collect())) == set(SOURCE_TABLES)
    for check in report.collect():
        assert store[f"offending_{check.check_name}"].count() == check.failures
    unknown_teams_sql = crosscheck.statement("unknown_team_matches")
    assert_matches_sql(store["offending_teams"], unknown_teams_sql, odd_dir)
    for name in ("dim_players", "fact_team_match", "fact_player_match"):
        assert_matches_sql(spark.table(name), crosscheck.statement(name), odd_dir)


def test_rejects_duplicate_benchmarks_for_an_edition(spark, empty_dir, tmp_path):
    history = create_benchmark_table(
        spark, [(1, 1990, "Estia", None, 8, 10, 25, 2.5, 0.2)] * 2
    )
    model = Model(
        ChainMap({"benchmark_history": history}, ParquetFolder(spark, empty_dir))
    )
    with pytest.raises(ValueError, match="more than one benchmark"):
        publish.publish_benchmarks(model, tmp_path)
    assert not TableStore(spark, tmp_path)


def test_read_page_selects_edition_with_partition_pruning(
    spark, odd_dir, sample_dir, tmp_path
):
    queries.publish_team_page(spark, sample_dir, str(tmp_path))
    page_df = queries.publish_team_page(spark, odd_dir, str(tmp_path))
    assert_matches_sql(page_df, crosscheck.statement("publish_team_page"), odd_dir)

    edition_df = pages.read_page(spark, tmp_path, "team_page", 2, 2002)
    expected = [row for row in page_df.collect() if row[:2] == (2, 2002)]
    assert expected
    assert_same_rows(edition_df, expected)
    plan = get_physical_plan(edition_df)
    assert "= 2002)" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert "EqualTo(competition_id,2)" in plan


@pytest.mark.parametrize(
    "filters, leaders",
    [
        ({"team": "Brook"}, [("TAVO REIS", 2), ("TAVO", 1)]),
        (
            {"position": "Forward", "stage": "Group Stage"},
            [("INES MUNIZ", 1), ("TAVO REIS", 1)],
        ),
        ({"team": "Dune", "stage": "Group Stage"}, []),
    ],
)
def test_player_page_applies_filters(spark, cup_warehouse, tmp_path, filters, leaders):
    page_df = queries.publish_player_page(
        spark, cup_warehouse, str(tmp_path), **filters
    )
    leaderboard_df = page_df.filter("visual = 'contributions'").orderBy("place")
    assert leaderboard_df.select("player_key", "value").collect() == leaders


def test_unfiltered_slice_returns_entire_fact_table(spark, odd_dir):
    unfiltered_df = slice_player_facts(
        spark, odd_dir, team=None, position=None, stage=None
    )
    assert_same_rows(unfiltered_df, fact_player_match(spark, odd_dir))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_key_findings_match_reference_sql_and_titles_include_subject(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    findings_df = queries.publish_key_findings(spark, data_dir)
    assert_matches_sql(
        findings_df.drop("title"), crosscheck.statement("key_finding_values"), data_dir
    )
    assert all((row.subject or "") in row.title for row in findings_df.collect())


def test_stored_finding_titles_reflect_filters(spark, cup_warehouse, tmp_path):
    queries.publish_key_findings(
        spark, cup_warehouse, str(tmp_path), "Brook", stage="Knockouts"
    )
    stored_df = pages.read_page(spark, tmp_path, "key_findings", *EDITION)
    findings = {row.finding: row for row in stored_df.collect()}
    assert {
        (row.selection, row.team, row.position, row.stage) for row in findings.values()
    } == {("custom", "Brook", None, "Knockouts")}
    assert findings["scoring_since"].title == "1.50 goals per match, the most so far."
    assert findings["worst_finisher"].subject.startswith("TAVO")
    assert findings["worst_finisher"].page == "player_page"


def test_linking_facts_preserves_rows_and_adds_resolved_ids(spark, odd_dir, tmp_path):
    links = queries.link_facts_to_players(spark, odd_dir, str(tmp_path))
    store = TableStore(spark, tmp_path)
    for name, link_type, id_col in [
        ("fact_player_match", "appearance", "player_id"),
        ("fact_goals", "scorer", "scorer_id"),
        ("fact_goals", "assist", "assist_id"),
    ]:
        without_ids_df = store[name].drop("player_id", "scorer_id", "assist_id")
        assert_matches_sql(without_ids_df, crosscheck.statement(name), odd_dir)
        mention_counts = (
            links.filter(links.link == link_type).groupBy("player_id").sum("mentions")
        )
        assert_same_rows(
            store[name].groupBy(id_col).count().dropna(), mention_counts.dropna()
        )
    unresolved_df = links.filter("status IN ('unregistered', 'ambiguous')")
    assert_same_rows(store["links_to_review"], unresolved_df)
