"""Publish the star schema for the dashboard to import."""

from collections import ChainMap

from pyspark.sql import DataFrame

from touchline.model.star import PUBLISHED_OBJECTS, Model
from touchline.operators.integrity import key_uniqueness
from touchline.quality import audits
from touchline.sources.concurrency import run_concurrently
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import materialize
from touchline.sources.store import TableStore
from touchline.sources.tables import Tables

_DIMENSION_KEYS = {
    "dim_players": ["player_key"],
    "dim_matches": ["match_no"],
    "dim_podium": [*EDITION_COLUMNS, "pos_order"],
    "venues": ["stadium_name"],
    "edition_benchmarks": list(EDITION_COLUMNS),
}


def stage_star(model: Model, store: TableStore) -> None:
    """Stage the ``PUBLISHED_OBJECTS`` without committing them."""
    storage_model = model.for_storing()
    run_concurrently(
        store.spark,
        PUBLISHED_OBJECTS,
        lambda name: store.replace(name, storage_model[name]),
    )


def audit_star(published_tables: Tables, teams_df: DataFrame) -> dict[str, DataFrame]:
    """Return dimension grain and foreign key audit reports for a written star schema."""
    return {
        "dimension_grain": audits.grain_report(published_tables, _DIMENSION_KEYS),
        "foreign_key_audit": audits.foreign_key_audit(
            Model(ChainMap({"teams": teams_df}, published_tables))
        ),
    }


def publish_star(model: Model, target: str) -> TableStore:
    """Overwrite ``target`` with the star schema, register its tables and export them as folders."""
    # Four tables derive from the repaired matches, so materialize them to run the lookups once.
    matches_df = materialize(model.for_storing().repaired_matches)
    star_store = TableStore.replacing(matches_df.sparkSession, target)
    stage_star(
        Model(ChainMap({"repaired_matches": matches_df}, model.tables)), star_store
    )
    star_store.commit()
    star_store.register()
    star_store.export()
    return star_store


def write_audit_reports(
    star_store: TableStore, reports: Tables, target: str
) -> TableStore:
    """Write a star schema's audit reports to a separate folder that the dashboard does not read."""
    report_store = TableStore.replacing(star_store.spark, target)
    report_store.replace_all(reports)
    report_store.commit(star_version=star_store.version)
    report_store.export()
    return report_store


def publish_benchmarks(model: Model, target: str) -> DataFrame:
    """Replace ``edition_benchmarks``, or raise ``ValueError`` if an edition has multiple rows."""
    benchmarks_df = model.edition_benchmarks
    store = TableStore(benchmarks_df.sparkSession, target)
    store.replace("edition_benchmarks", benchmarks_df)
    duplicate_key_count = (
        key_uniqueness(store["edition_benchmarks"], EDITION_COLUMNS)
        .first()
        .repeated_keys
    )
    if duplicate_key_count:
        raise ValueError(
            f"{duplicate_key_count} editions have more than one benchmark row"
        )
    store.commit()
    return store["edition_benchmarks"]
