"""Data-quality reports computed from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.model.star import Model
from touchline.quality import (
    audits,
    fix_review,
    plausibility,
    profiling,
    reconciliation,
    referees,
    spellings,
    suggestions,
)
from touchline.sources.tables import open_tables


def source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key and required column violations in the source tables."""
    return audits.source_constraints(open_tables(spark, data_dir))


def grain_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw table's row count with its distinct join key count."""
    return audits.grain_uniqueness(open_tables(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key in the star schema."""
    return audits.foreign_key_audit(Model.open(spark, data_dir))


def player_orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appearances, goals, assists and player-of-the-match awards of unregistered players."""
    return audits.audit_foreign_keys(Model.open(spark, data_dir), audits.PLAYER_LINKS)


def unknown_stadium_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose stadium is still unknown after repairs."""
    model = Model.open(spark, data_dir)
    return audits.unknown_stadium_matches(model.repaired_matches, model["venues"])


def unknown_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with a team that is still unknown after repairs."""
    model = Model.open(spark, data_dir)
    return audits.unknown_team_matches(model.repaired_matches, model["teams"])


def team_stats_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count team fact rows without statistics per edition, before and after the team fixes."""
    return audits.team_stats_coverage(Model.open(spark, data_dir))


def player_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct registered players who share a name key."""
    return audits.find_player_key_collisions(
        Model.open(spark, data_dir).dim_players
    ).select(
        "player_id",
        "player_key",
        "player_name",
        "playing_role",
        "team_name",
        "entities",
    )


def one_sided_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player rows found in only the attacking or only the defensive statistics."""
    return audits.one_sided_player_rows(Model.open(spark, data_dir).player_sheets)


def reconcile_team_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams whose summed shots differ from the provider's total for the edition."""
    tables = open_tables(spark, data_dir)
    return reconciliation.team_shots(
        tables["match_stats"], tables["match_results"], tables["team_totals"]
    )


def reconcile_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched, missing or duplicate team totals."""
    model = Model.open(spark, data_dir)
    return reconciliation.team_total_discrepancies(
        model.team_matches, model["team_totals"]
    )


def reconcile_player_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose summed goals differ from the provider's total for the edition."""
    model = Model.open(spark, data_dir)
    return reconciliation.player_goals(
        model.tallies_by_match, model["match_results"], model["player_totals"]
    )


def reconcile_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched, missing or duplicate player totals."""
    model = Model.open(spark, data_dir)
    return reconciliation.player_total_discrepancies(
        model.tallies_by_match, model["match_results"], model["player_totals"]
    )


def goal_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose goal row count differs from the score, and the effect of the goal fixes."""
    model = Model.open(spark, data_dir)
    return reconciliation.goal_count_mismatches(
        model["match_results"], model["goals"], model.repaired_goals
    )


def scorer_sheet_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose goals or assists differ between the goal and player fact tables."""
    model = Model.open(spark, data_dir)
    return reconciliation.scorer_sheet_mismatches(
        model.fact_goals, model.player_tallies
    )


def result_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose winner is inconsistent with the score and how the match was decided."""
    return plausibility.result_contradictions(
        Model.open(spark, data_dir).repaired_matches
    )


def repeated_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals that appear to duplicate an earlier goal under a new goal number."""
    return plausibility.repeated_goals(Model.open(spark, data_dir).fact_goals)


def repeated_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams and players with duplicate statistics rows for a match, flagging conflicts."""
    return plausibility.repeated_statistics(open_tables(spark, data_dir))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of every raw categorical value, including nulls and blanks."""
    return profiling.category_profile(open_tables(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, zero count, range and mean of every raw measure."""
    return profiling.numeric_profile(open_tables(spark, data_dir))


def normalize_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every spelling of a player's name with its normalized join key."""
    return spellings.name_keys(open_tables(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names and categories that differ only in case, accents or padding."""
    return spellings.spelling_variants(open_tables(spark, data_dir))


def encoding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that were imported with the wrong encoding, and their corrected values."""
    return spellings.garbled_names(open_tables(spark, data_dir))


def leftover_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known misspellings that remain after repairs."""
    return spellings.leftover_spellings(Model.open(spark, data_dir))


def suggest_goal_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the correct match for goals assigned to a match between other teams."""
    model = Model.open(spark, data_dir)
    return suggestions.find_goal_reassignments(
        model.repaired_goals, model.repaired_matches
    )


def suggest_name_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest canonical names for unknown team and stadium names."""
    model = Model.open(spark, data_dir)
    return suggestions.find_alias_candidates(
        model.repaired_matches, model["teams"], model["venues"]
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias transitively to its final name, flagging cycles."""
    return suggestions.resolve_aliases(open_tables(spark, data_dir)["fixes"])


def verify_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fix still applies, has a known target and does not merge two known names."""
    return fix_review.verify_fixes(open_tables(spark, data_dir))


def referee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group short, full and differently accented referee names that likely refer to one person."""
    return referees.resolve_identities(open_tables(spark, data_dir)["match_results"])


def referee_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and cards per referee, aggregated across name variants."""
    model = Model.open(spark, data_dir)
    return referees.cards_by_referee(model["match_results"], model.fact_team_match)
