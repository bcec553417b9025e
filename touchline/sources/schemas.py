"""Schemas and constraints for all input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns that identify one tournament.
EDITION_COLUMNS = ("competition_id", "year")

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_EXPECTED_GOALS = DecimalType(5, 2)
_EXPECTED_GOALS_TOTAL = DecimalType(6, 2)
_TOTAL = DecimalType(6, 1)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, in file column order, and the constraints enforced on load."""

    schema: StructType
    primary_key: str | None = None
    required: tuple[str, ...] = ()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def drop_edition_columns(schema: StructType) -> StructType:
    """Return the schema without the edition columns, which single-edition files omit."""
    return StructType([field for field in schema if field.name not in EDITION_COLUMNS])


SOURCE_TABLES = {
    "teams": TableSpec(
        _build_schema(team_id=_ID, team_name=_TEXT, manager=_TEXT),
        primary_key="team_id",
        required=("team_name",),
    ),
    "venues": TableSpec(
        _build_schema(stadium_id=_ID, stadium_name=_TEXT, city=_TEXT, country=_TEXT),
        primary_key="stadium_id",
        required=("stadium_name",),
    ),
    "players": TableSpec(
        _build_schema(
            player_id=_ID,
            player_name=_TEXT,
            player_age=_INT,
            playing_role=_TEXT,
            team_name=_TEXT,
        ),
        primary_key="player_id",
        required=("player_name",),
    ),
    # htg and atg are the home and away goals; potm is the player of the match.
    "match_results": TableSpec(
        _build_schema(
            match_no=_ID,
            match_type=_TEXT,
            group_name=_TEXT,
            home_team=_TEXT,
            htg=_INT,
            atg=_INT,
            away_team=_TEXT,
            winner=_TEXT,
            potm=_TEXT,
            stadium=_TEXT,
            city=_TEXT,
            referee=_TEXT,
            result_in=_TEXT,
            competition_id=_ID,
            year=_INT,
        ),
        primary_key="match_no",
    ),
    # xg is expected goals; bcm is big chances missed.
    "match_stats": TableSpec(
        _build_schema(
            match_no=_ID,
            team=_TEXT,
            possession=_INT,
            xg=_EXPECTED_GOALS,
            shots=_INT,
            on_target=_INT,
            bcm=_INT,
            yellow_c=_INT,
            red_c=_INT,
            fouls=_INT,
        )
    ),
    # half is a string because extra time is encoded as ET-1 and ET-2. Shootout goals are excluded.
    "goals": TableSpec(
        _build_schema(
            goal_no=_ID,
            scored_for=_TEXT,
            scored_by=_TEXT,
            minute=_INT,
            half=_TEXT,
            assist_by=_TEXT,
            goal_type=_TEXT,
            scored_ag=_TEXT,
            match_no=_ID,
        ),
        primary_key="goal_no",
    ),
    "attack_stats": TableSpec(
        _build_schema(
            player_name=_TEXT,
            team_name=_TEXT,
            match_no=_ID,
            goals=_INT,
            assists=_INT,
            xg=_EXPECTED_GOALS,
            bcm=_INT,
            dribbles=_INT,
            chances_created=_INT,
        )
    ),
    "defence_stats": TableSpec(
        _build_schema(
            player_name=_TEXT,
            team_name=_TEXT,
            match_no=_ID,
            tackles=_INT,
            recoveries=_INT,
            gk_saves=_INT,
        )
    ),
    # The provider's own totals per edition, used for reconciliation only and never for reporting.
    "team_totals": TableSpec(
        _build_schema(
            team=_TEXT,
            matches=_INT,
            goals=_INT,
            avg_pos=DecimalType(5, 2),
            xg=_EXPECTED_GOALS_TOTAL,
            shots=_TOTAL,
            on_target=_TOTAL,
            bcm=_TOTAL,
            yellow_c=_TOTAL,
            red_c=_TOTAL,
            fouls=_TOTAL,
            competition_id=_ID,
            year=_INT,
        )
    ),
    "player_totals": TableSpec(
        _build_schema(
            player=_TEXT,
            player_position=_TEXT,
            team=_TEXT,
            goals=_TOTAL,
            assists=_TOTAL,
            xg=_EXPECTED_GOALS_TOTAL,
            bcm=_TOTAL,
            dribbles=_TOTAL,
            chances_created=_TOTAL,
            tackles=_TOTAL,
            recoveries=_TOTAL,
            saves=_TOTAL,
            competition_id=_ID,
            year=_INT,
        )
    ),
}

SCHEMAS = {name: table.schema for name, table in SOURCE_TABLES.items()} | {
    # Manual corrections; a higher fix_id is more recent.
    "fixes": _build_schema(
        fix_id=_ID,
        kind=_TEXT,
        goal_no=_ID,
        match_no=_ID,
        wrong_name=_TEXT,
        right_name=_TEXT,
    ),
    # Raw lines of the CSV files that the provider redelivered.
    "feed_lines": _build_schema(
        line_id=_ID,
        delivery_id=_ID,
        competition_id=_ID,
        year=_INT,
        issued_at=TimestampType(),
        file_name=_TEXT,
        line_no=_INT,
        line=_TEXT,
        expected_rows=_INT,
    ),
}
