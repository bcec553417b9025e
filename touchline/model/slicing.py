"""Dashboard filters that propagate in one direction, from dimensions to facts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.operators.joins import semi_join


def filter_fact_by_dimension(
    fact: DataFrame, dimension: DataFrame, key: str, **filters: object
) -> DataFrame:
    """Semi-join the fact to the dimension rows that match all equality ``filters``.

    Filters set to None are ignored. With no active filters, the fact is returned unchanged.
    """
    conditions = [
        col(name) == value for name, value in filters.items() if value is not None
    ]
    for condition in conditions:
        dimension = dimension.filter(condition)
    return semi_join(fact, dimension, [key]) if conditions else fact


@dataclass(frozen=True)
class PlayerFilter:
    """Filters for the player page. ``team`` refers to the player's registered team."""

    team: str | None = None
    position: str | None = None
    stage: str | None = None

    def apply(
        self, df: DataFrame, dim_players: DataFrame, dim_matches: DataFrame
    ) -> DataFrame:
        """Filter any DataFrame that has ``player_key`` and ``match_no`` columns."""
        named_players = dim_players.filter(col("player_key") != "")
        df = filter_fact_by_dimension(
            df, dim_matches, "match_no", match_type=self.stage
        )
        return filter_fact_by_dimension(
            df,
            named_players,
            "player_key",
            team_name=self.team,
            playing_role=self.position,
        )
