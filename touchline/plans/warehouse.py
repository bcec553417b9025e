"""End-to-end jobs that build a warehouse from CSV files and refresh it."""

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from touchline.functions.columns import sums
from touchline.model.dimensions import with_match_columns
from touchline.model.star import Model
from touchline.operators.integrity import row_counts, row_counts_by
from touchline.operators.reshape import create_literal_df, make_struct, union_all
from touchline.plans.load import stage_sources
from touchline.plans.publish import stage_star, audit_star
from touchline.plans.repair import stage_repairs
from touchline.plans.validate import integrity_checks, stage_validation
from touchline.quality.spellings import garbled_names
from touchline.sources.csv_files import CsvFolder
from touchline.sources.schemas import EDITION_COLUMNS, SOURCE_TABLES
from touchline.sources.tables import Tables, Warehouse

log = logging.getLogger(__name__)

BUILD_STAGES = ("load", "inspect", "repair", "publish", "audit")


def build_warehouse(
    csv_folder: CsvFolder,
    fixes: DataFrame,
    target: str,
    history: DataFrame | None = None,
    stop_after: str = BUILD_STAGES[-1],
) -> Warehouse:
    """Run the ``BUILD_STAGES`` on the CSV files to produce a published, audited star schema.

    Each stage commits its tables with a fingerprint of the inputs. A rerun with the same files
    and fixes skips completed stages; changed inputs trigger a full rebuild. Only the load stage
    can reject the data, by raising ``LoadError``; later issues are stored as reports.
    ``history`` supplies the benchmarks for editions whose matches are not in the files.
    """
    manual_tables = _get_manual_tables(fixes, history)
    warehouse = Warehouse(csv_folder.spark, target, latest=True)
    private = warehouse.private
    published = warehouse.published

    def inspect_sources() -> None:
        counts = row_counts({name: private[name] for name in SOURCE_TABLES})
        private.replace_all(
            {"source_row_counts": counts, "garbled_names": garbled_names(private)}
        )

    def run_audits() -> None:
        stage_validation(Model(warehouse.tables), private)
        private.replace_all(audit_star(published, private["teams"]))

    stages = {
        "load": (private, lambda: _stage_inputs(csv_folder, manual_tables, warehouse)),
        "inspect": (private, inspect_sources),
        "repair": (private, lambda: stage_repairs(private, private)),
        "publish": (published, lambda: _stage_model(warehouse)),
        "audit": (private, run_audits),
    }
    fingerprint = (
        _fingerprint([csv_folder.listing(), *manual_tables.values()])
        + f" {csv_folder.edition}"
    )
    for name in BUILD_STAGES[: BUILD_STAGES.index(stop_after) + 1]:
        store, run_stage = stages[name]
        if store.notes.get(name) == fingerprint:
            log.info("stage %s is already finished", name)
            continue
        run_stage()
        store.commit(**{"load": fingerprint, name: fingerprint})
        log.info("stage %s finished", name)
    published.register()
    return warehouse


def refresh_warehouse(
    csv_folder: CsvFolder,
    fixes: DataFrame,
    target: str,
    history: DataFrame | None = None,
) -> Warehouse:
    """Run a full refresh of a warehouse from new files and store its ``integrity_checks``.

    Readers see the old data until the published store commits, then the new, repaired data.
    The refresh is safe to rerun after a ``LoadError`` or a crash. Failed checks do not roll it back.
    """
    warehouse = Warehouse(csv_folder.spark, target, latest=True)
    if not warehouse.private:
        raise FileNotFoundError(
            f"{target} holds no warehouse to refresh; build one first"
        )
    _stage_inputs(csv_folder, _get_manual_tables(fixes, history), warehouse)
    stage_repairs(warehouse.private, warehouse.private)
    _stage_model(warehouse)
    warehouse.private.replace(
        "integrity_checks", integrity_checks(Model(warehouse.tables))
    )
    load_id = uuid.uuid4().hex
    warehouse.private.commit(load=load_id)
    warehouse.published.commit(load=load_id)
    warehouse.published.register()
    return warehouse


def edition_row_counts(published: Tables) -> DataFrame:
    """Count the rows per edition in the published tables.

    Fact rows with an unknown match are counted in a null-edition row, which is always present.
    """
    matches = published["dim_matches"]
    fact_tables = {
        "team_rows": "fact_team_match",
        "player_rows": "fact_player_match",
        "goal_rows": "fact_goals",
    }
    tables = {"matches": matches, "podium_rows": published["dim_podium"]} | {
        count_col: with_match_columns(published[name], matches, how="left")
        for count_col, name in fact_tables.items()
    }
    null_edition_df = create_literal_df(
        matches.sparkSession, [make_struct(**dict.fromkeys(tables, 0))]
    )
    return (
        row_counts_by(tables, EDITION_COLUMNS)
        .unionByName(null_edition_df, allowMissingColumns=True)
        .groupBy(*EDITION_COLUMNS)
        .agg(*sums(*tables))
    )


def _get_manual_tables(fixes: DataFrame, history: DataFrame | None) -> Tables:
    return {"fixes": fixes} | (
        {} if history is None else {"benchmark_history": history}
    )


def _stage_inputs(
    csv_folder: CsvFolder, manual_tables: Tables, warehouse: Warehouse
) -> None:
    warehouse.private.clear()
    stage_sources(csv_folder, warehouse.private)
    warehouse.private.replace_all(manual_tables)


def _stage_model(warehouse: Warehouse) -> None:
    warehouse.published.clear()
    stage_star(Model(warehouse.private), warehouse.published)


def _fingerprint(dfs: Iterable[DataFrame]) -> str:
    """Compute an order-independent checksum over all rows of the DataFrames."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20,0)").alias("hash")
    return str(
        union_all(df.select(row_hash) for df in dfs).agg(F.sum("hash")).first()[0]
    )
