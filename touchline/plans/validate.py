"""Validation checks run after a transformation or refresh. Failures are reported, not raised."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from touchline.functions.text import is_mojibake
from touchline.model.player_facts import APPEARANCE_KEY
from touchline.model.star import Model
from touchline.operators.integrity import join_coverage, key_uniqueness, row_counts
from touchline.operators.joins import find_orphan_rows, prefilter_orphan_candidates
from touchline.operators.reshape import union_all
from touchline.plans.repair import stage_repairs
from touchline.quality import audits, reconciliation, spellings
from touchline.sources.schemas import SOURCE_TABLES
from touchline.sources.store import TableStore
from touchline.sources.tables import Tables

_VALIDATED_OBJECTS = ("dim_players", "fact_player_match", "fact_team_match")
_REFRESH_LINKS = ("ftm_bad_match", "fpm_bad_match", "fpm_bad_player", "dim_bad_venue")


def find_invalid_rows(model: Model) -> dict[str, DataFrame]:
    """Return the rows that fail each validation check, keyed by check name."""
    tables = model.tables
    matches = model.repaired_matches
    players = model.dim_players
    player_facts = model.fact_player_match
    orphan_candidates, player_keys = prefilter_orphan_candidates(
        player_facts, "player_key", players.select("player_key")
    )
    candidate_facts, candidate_totals = (
        reconciliation.prefilter_goal_mismatch_candidates(
            player_facts, matches, tables["player_totals"]
        )
    )
    return {
        "goal_types": spellings.miscased_goals(model.repaired_goals),
        "stadiums": audits.unknown_stadium_matches(matches, tables["venues"]),
        "teams": audits.unknown_team_matches(matches, tables["teams"]),
        "player_keys": audits.find_player_key_collisions(players).filter(
            "player_id != first_player_id"
        ),
        "orphan_players": find_orphan_rows(
            orphan_candidates, "player_key", player_keys
        ),
        "team_stats": model.fact_team_match.filter(col("possession").isNull()),
        "team_shots": reconciliation.team_shots(
            tables["match_stats"], matches, tables["team_totals"]
        ),
        "player_goals": reconciliation.player_goals(
            candidate_facts, matches, candidate_totals
        ),
    }


def stage_validation(model: Model, store: TableStore) -> None:
    """Write ``validation_report`` and each check's failing rows as ``offending_<check>``."""
    invalid_rows = find_invalid_rows(model)
    store.replace_all({f"offending_{check}": df for check, df in invalid_rows.items()})
    failure_counts = row_counts(
        {check: store[f"offending_{check}"] for check in invalid_rows}
    )
    store.replace(
        "validation_report",
        _with_passed_flag(failure_counts.toDF("check_name", "failures")),
    )


def transform_and_validate(tables: Tables, target: str) -> TableStore:
    """Repair the sources, store the player dimension and both match facts, and validate them.

    The three tables are also registered as views.
    """
    store = TableStore.replacing(tables["fixes"].sparkSession, target)
    model = Model(ChainMap(store, tables))
    store.replace("source_row_counts", row_counts(model.objects(*SOURCE_TABLES)))
    stage_repairs(tables, store)
    store.replace_all(model.for_storing().objects(*_VALIDATED_OBJECTS))
    stage_validation(model, store)
    store.commit()
    store.create_views(_VALIDATED_OBJECTS)
    return store


def integrity_checks(model: Model) -> DataFrame:
    """Return the seven post-refresh check results as (check_no, row_count, failures, passed).

    1. team names have no encoding errors; 2. player keys are unique; 3. the player fact is unique
    at its grain; 4. every team fact row has statistics; 5. match numbers are unique; 6. every
    scorer is registered; 7. the match, player and venue foreign keys all resolve.
    """

    def count_duplicates(df: DataFrame, *key_cols: str) -> DataFrame:
        duplicate_count = col("row_count") - col("unique_keys")
        return key_uniqueness(df, key_cols).select("row_count", duplicate_count)

    def with_check_number(check: DataFrame, check_no: int) -> DataFrame:
        return check.toDF("row_count", "failures").select(
            lit(check_no).alias("check_no"), "*"
        )

    table_checks = [
        model["teams"].agg(count("*"), count_if(is_mojibake(col("team_name")))),
        count_duplicates(model.dim_players, "player_key"),
        count_duplicates(model.fact_player_match, *APPEARANCE_KEY),
        join_coverage(model.fact_team_match, "possession"),
        count_duplicates(model.dim_matches, "match_no"),
    ]
    foreign_keys = {name: audits.FOREIGN_KEYS[name] for name in _REFRESH_LINKS}
    is_scorer_check = col("link") == "scorer"
    foreign_key_checks = (
        audits.audit_foreign_keys(
            model, foreign_keys | {"scorer": audits.PLAYER_LINKS["scorer"]}
        )
        .groupBy(when(is_scorer_check, 6).otherwise(7).alias("check_no"))
        .agg(
            F.sum(when(is_scorer_check, col("row_count"))).alias("row_count"),
            F.sum("orphans").alias("failures"),
        )
    )
    checks = [
        with_check_number(check, check_no)
        for check_no, check in enumerate(table_checks, 1)
    ]
    return _with_passed_flag(union_all([*checks, foreign_key_checks]))


def _with_passed_flag(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", col("failures") == 0)
