"""The whole model over one set of tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.model import (
    benchmarks,
    dimensions,
    goal_facts,
    player_facts,
    repairs,
    team_facts,
)
from touchline.operators.skew import (
    TASK_COLUMN,
    repartition_if_balanced,
    copartition_by_range,
    is_balanced,
)
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.tables import Tables, open_tables

# What a dashboard imports. Raw tables and control totals are deliberately not among them.
PUBLISHED_OBJECTS = (
    "dim_players",
    "dim_matches",
    "dim_podium",
    "fact_team_match",
    "fact_player_match",
    "fact_goals",
    "venues",
    "edition_benchmarks",
)


def _stored_or_derived(derive: Callable[["Model"], DataFrame]) -> property:
    def get(model: "Model") -> DataFrame:
        name = derive.__name__
        if name in model.tables:
            return model.tables[name]
        if name not in model._derived:
            model._derived[name] = derive(model)
        return model._derived[name]

    return property(get, doc=derive.__doc__)


class Model:
    """The repaired tables, dimensions and facts that follow from the source tables and fixes.

    An object is read from ``tables`` if it is stored there, and derived from its inputs if not.
    So the same code runs on raw tables, inside a half-finished job, and on a built warehouse.
    """

    def __init__(self, tables: Tables, storing: bool = False) -> None:
        self.tables = tables
        self._storing = storing
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Model":
        """The model over a folder of Parquet tables or a warehouse."""
        return cls(open_tables(spark, data_dir))

    def for_storing(self) -> "Model":
        """The same rows, by plans that suit a job that writes every column.

        Only rows that may have a fix move to meet it, and the team fact stays in match order. That
        costs a few small jobs, which a query over some of the columns would not earn back.
        """
        return Model(self.tables, storing=True)

    def __getitem__(self, name: str) -> DataFrame:
        """A source table or model object by name."""
        is_model_object = isinstance(getattr(Model, name, None), property)
        return getattr(self, name) if is_model_object else self.tables[name]

    def objects(self, *names: str) -> dict[str, DataFrame]:
        """Several source tables or model objects by name."""
        return {name: self[name] for name in names}

    @_stored_or_derived
    def repaired_matches(self) -> DataFrame:
        return repairs.repair_matches(
            self["match_results"], self["fixes"], sieved=self._storing
        )

    @_stored_or_derived
    def repaired_goals(self) -> DataFrame:
        return repairs.repair_goals(self["goals"], self["fixes"], sieved=self._storing)

    @_stored_or_derived
    def dim_players(self) -> DataFrame:
        return dimensions.dim_players(self["players"])

    @_stored_or_derived
    def dim_matches(self) -> DataFrame:
        return dimensions.dim_matches(self.repaired_matches)

    @_stored_or_derived
    def dim_podium(self) -> DataFrame:
        return dimensions.dim_podium(self.repaired_matches)

    @_stored_or_derived
    def sides(self) -> DataFrame:
        """Exactly two rows per repaired match, with results but without statistics."""
        return team_facts.with_result_columns(
            team_facts.unpivot_sides(self.repaired_matches)
        )

    @_stored_or_derived
    def team_matches(self) -> DataFrame:
        """``fact_team_match`` with each row's edition."""
        if "fact_team_match" in self.tables:
            return dimensions.with_match_columns(self.fact_team_match, self.dim_matches)
        return team_facts.team_matches(
            self.sides, self["match_stats"], by_range=self._storing
        )

    @_stored_or_derived
    def fact_team_match(self) -> DataFrame:
        return self.team_matches.drop(*EDITION_COLUMNS)

    @_stored_or_derived
    def player_sheets(self) -> DataFrame:
        """The raw attacking and defensive rows together, with ``side`` and ``player_key``."""
        sheets = player_facts.union_player_stats(
            self["attack_stats"], self["defence_stats"]
        )
        return player_facts.with_player_key(sheets)

    @_stored_or_derived
    def fact_player_match(self) -> DataFrame:
        return player_facts.fact_player_match(
            self["attack_stats"], self["defence_stats"]
        )

    @_stored_or_derived
    def appearances(self) -> DataFrame:
        """``fact_player_match`` summed per player key and match, with its ``fact_rows``."""
        if "fact_player_match" in self.tables:
            return player_facts.aggregate_appearances(self.fact_player_match)
        return player_facts.appearances(self.player_sheets)

    @_stored_or_derived
    def player_tallies(self) -> DataFrame:
        """The cheapest rows that add up like ``fact_player_match``: itself, if it is stored."""
        if "fact_player_match" in self.tables:
            return self.fact_player_match.withColumn("fact_rows", lit(1))
        return self.appearances

    @_stored_or_derived
    def appearances_by_match(self) -> DataFrame:
        """``appearances`` that join to the matches without another shuffle, if none is crowded."""
        if "fact_player_match" in self.tables:
            return player_facts.aggregate_appearances(
                repartition_if_balanced(self.fact_player_match, ["match_no"])
            )
        sheets = player_facts.union_player_stats(
            self["attack_stats"], self["defence_stats"]
        )
        return player_facts.appearances(
            player_facts.with_player_key(repartition_if_balanced(sheets, ["match_no"]))
        )

    @_stored_or_derived
    def tallies_by_match(self) -> DataFrame:
        """``player_tallies`` for a measure that joins them to the matches."""
        if "fact_player_match" in self.tables:
            return self.player_tallies
        return self.appearances_by_match

    def tallies_with(self, columns: Sequence[str]) -> DataFrame:
        """``player_tallies`` with columns of their match, for sums over neighbouring matches."""
        matches = self.repaired_matches.select("match_no", *columns)
        key = ["match_no"]
        if "fact_player_match" not in self.tables:
            sheets = player_facts.union_player_stats(
                self["attack_stats"], self["defence_stats"]
            )
            sheets = sheets.filter(col("match_no").isNotNull())
            if is_balanced(sheets, key):
                sheets, matches = copartition_by_range([sheets, matches], key)
                tallies = player_facts.appearances(
                    player_facts.with_player_key(sheets), [TASK_COLUMN]
                )
                return tallies.join(matches, [TASK_COLUMN, *key]).drop(TASK_COLUMN)
        return dimensions.with_match_columns(self.player_tallies, matches, columns)

    @_stored_or_derived
    def fact_goals(self) -> DataFrame:
        return goal_facts.fact_goals(self.repaired_goals)

    @_stored_or_derived
    def edition_benchmarks(self) -> DataFrame:
        """The editions on file, and those that only a ``benchmark_history`` table knows."""
        on_file = benchmarks.edition_benchmarks(
            self.repaired_matches, self["teams"], self["venues"]
        )
        if "benchmark_history" in self.tables:
            return benchmarks.append_historical_benchmarks(
                on_file, self["benchmark_history"]
            )
        return on_file
