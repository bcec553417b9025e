"""Generate dashboard chart titles for each filter selection."""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from touchline.measures import findings
from touchline.model.dimensions import with_match_columns
from touchline.model.slicing import PlayerFilter
from touchline.model.star import Model
from touchline.operators.joins import semi_join
from touchline.operators.reshape import union_all
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import MaterializeFn

# The dashboard page that shows each finding.
_PAGE_BY_FINDING = {
    "scoring_since": "overview_page",
    "busiest_band": "overview_page",
    "possession": "team_page",
    "best_defence": "team_page",
    "worst_finisher": "player_page",
    "top_creator": "player_page",
}


def key_findings(
    model: Model, selections: Mapping[str, PlayerFilter], materialize_fn: MaterializeFn
) -> DataFrame:
    """Return one row per edition, selection and finding, with its title, filters and page.

    Filters are applied before ranking. The stage filter applies to all findings, including the
    earlier editions used to compare rates. Team and position filters apply only to player findings.
    """
    matches_df = materialize_fn(model.for_storing().repaired_matches)
    model = Model(ChainMap({"repaired_matches": matches_df}, model.tables))
    stage_cols = [*EDITION_COLUMNS, "match_type"]
    players_df = model.dim_players
    result_cols = ("possession", "outcome", "goals_for", "goals_against")
    team_matches_df = materialize_fn(
        model.team_matches.select(*stage_cols, *result_cols)
    )
    goals_df = model.fact_goals.select("match_no", "minute_bucket", "assist_key")
    goals_df = materialize_fn(with_match_columns(goals_df, matches_df, stage_cols))
    grouped_tallies = model.tallies_with(stage_cols).groupBy(*stage_cols, "player_key")
    xg_deltas_df = grouped_tallies.agg((F.sum("goals") - F.sum("xg")).alias("delta"))
    xg_deltas_df = materialize_fn(semi_join(xg_deltas_df, players_df, ["player_key"]))

    def build_findings(selection_name: str, player_filter: PlayerFilter) -> DataFrame:
        in_stage = lit(player_filter.stage is None) | (
            col("match_type") == player_filter.stage
        )

        def apply_filters(df: DataFrame) -> DataFrame:
            return replace(player_filter, stage=None).apply(
                df.filter(in_stage), players_df, matches_df
            )

        grouped_deltas = apply_filters(xg_deltas_df).groupBy(
            *EDITION_COLUMNS, "player_key"
        )
        assists_df = apply_filters(goals_df.withColumn("player_key", col("assist_key")))
        finding_dfs = [
            findings.scoring_since(matches_df.filter(in_stage)),
            findings.possession_findings(team_matches_df.filter(in_stage)),
            findings.worst_finisher(grouped_deltas.agg(F.sum("delta").alias("delta"))),
            findings.finding_titles(
                model.sides.filter(in_stage), goals_df.filter(in_stage), assists_df
            ),
        ]
        labels = {"selection": selection_name} | asdict(player_filter)
        return union_all(finding_dfs).withColumns(
            {n: lit(v).cast("string") for n, v in labels.items()}
        )

    page = map_from_arrays(
        lit(list(_PAGE_BY_FINDING)), lit(list(_PAGE_BY_FINDING.values()))
    )[col("finding")]
    return union_all(
        build_findings(*selection) for selection in selections.items()
    ).withColumn("page", page)
