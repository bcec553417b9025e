"""Track each team's progression through the knockout rounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from touchline.functions.text import name_key
from touchline.model.dimensions import STAGE_ORDER
from touchline.model.terms import FINAL
from touchline.operators.joins import join_lookup
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import materialize

_ROUNDS = [*STAGE_ORDER, FINAL]


def knockout_bracket(sides_df: DataFrame) -> DataFrame:
    """Join each side in a knockout round before the final to its team's next-round match.

    ``status`` is 'through' or 'out' if the next round is consistent with ``advanced``, otherwise
    'vanished' or 'unexpected'. It is 'pending' until the next round has a match, and 'unknown' if
    the winner or team is missing. Teams are joined on their name key; scores are not used.
    """
    output_columns = [
        "match_no",
        "is_home",
        *EDITION_COLUMNS,
        "group_name",
        "team",
        "advanced",
    ]
    round_number = array_position(lit(_ROUNDS), col("group_name")).alias("round")
    knockouts_df = sides_df.filter(col("group_name").isin(_ROUNDS))
    team_rounds_df = materialize(
        knockouts_df.select(
            *output_columns, round_number, name_key("team").alias("team_key")
        )
    )

    round_keys = [*EDITION_COLUMNS, "round"]
    has_name = col("team_key") != ""
    next_round_df = team_rounds_df.withColumn("round", col("round") - 1)
    started_rounds_df = (
        next_round_df.select(round_keys).distinct().withColumn("has_begun", lit(True))
    )
    next_matches_df = (
        next_round_df.filter(has_name)
        .groupBy(*round_keys, "team_key")
        .agg(F.min("match_no").alias("next_match_no"))
    )
    advanced = col("advanced")
    has_next_match = col("next_match_no").isNotNull()
    status = (
        when(col("has_begun").isNull(), "pending")
        .when(advanced.isNull() | ~has_name, "unknown")
        .when(advanced, when(has_next_match, "through").otherwise("vanished"))
        .otherwise(when(has_next_match, "unexpected").otherwise("out"))
    )
    before_final_df = team_rounds_df.filter(col("group_name") != FINAL)
    joined_df = join_lookup(before_final_df, next_matches_df, [*round_keys, "team_key"])
    return join_lookup(joined_df, started_rounds_df, round_keys).select(
        *output_columns, "next_match_no", status.alias("status")
    )
