"""Define the relationships to configure in a BI tool and check them against the published data."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, when

from touchline.functions.numbers import total
from touchline.model.star import PUBLISHED_OBJECTS
from touchline.operators.integrity import ForeignKey, row_counts, row_counts_by
from touchline.operators.reshape import make_struct, union_all
from touchline.sources.tables import Tables

RELATIONSHIPS = (
    ForeignKey("fact_team_match", "match_no", "dim_matches", "match_no"),
    ForeignKey("fact_player_match", "match_no", "dim_matches", "match_no"),
    ForeignKey("fact_goals", "match_no", "dim_matches", "match_no"),
    ForeignKey("fact_player_match", "player_key", "dim_players", "player_key"),
    ForeignKey("fact_goals", "scorer_key", "dim_players", "player_key"),
    ForeignKey("fact_goals", "assist_key", "dim_players", "player_key"),
    ForeignKey("dim_matches", "stadium", "venues", "stadium_name"),
)


def check_relationships(reader_session: SparkSession, export_dir: str) -> DataFrame:
    """Return one row of join statistics per relationship, reading the tables from the catalog.

    ``joined_rows`` is the row count the join would produce, and ``multiplied_rows`` counts child
    rows that would fan out. Both are derived from per-key counts without running the join.
    ``exported_rows`` is the child table's row count in the Parquet export under ``export_dir``.
    """
    tables = {name: reader_session.table(name) for name in PUBLISHED_OBJECTS}
    fks_by_parent = defaultdict(list)
    for fk in RELATIONSHIPS:
        fks_by_parent[fk.parent, fk.parent_column].append(fk)
    join_stats_df = union_all(
        _compute_join_stats(tables, foreign_keys)
        for foreign_keys in fks_by_parent.values()
    )
    child_tables = dict.fromkeys(fk.child for fk in RELATIONSHIPS)
    export_counts_df = row_counts(
        {
            name: reader_session.read.parquet(f"{export_dir}/{name}")
            for name in child_tables
        }
    )
    return join_stats_df.join(
        export_counts_df.toDF("child", "exported_rows"), "child"
    ).select(
        *(
            "child",
            "child_column",
            "parent",
            "child_rows",
            "parent_rows",
            "exported_rows",
        ),
        *("joined_rows", "multiplied_rows", "one_to_many"),
    )


def _compute_join_stats(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Compute join statistics for foreign keys to one parent column, shuffling its keys once."""
    fks_by_alias = {f"children_{index}": fk for index, fk in enumerate(foreign_keys)}
    key_dfs = {
        name: tables[fk.child].select(fk.column) for name, fk in fks_by_alias.items()
    }
    key_dfs["parents"] = tables[foreign_keys[0].parent].select(
        foreign_keys[0].parent_column
    )
    parent_count = col("parents")
    has_key = col("key").isNotNull()
    is_duplicate_key = has_key & (parent_count > 1)
    stats_structs = [
        make_struct(
            child=fk.child,
            child_column=fk.column,
            parent=fk.parent,
            child_rows=total(name),
            parent_rows=total(parent_count),
            joined_rows=total(when(has_key, col(name) * parent_count)),
            multiplied_rows=total(when(is_duplicate_key, col(name))),
            one_to_many=count_if(is_duplicate_key) == 0,
        )
        for name, fk in fks_by_alias.items()
    ]
    key_counts_df = row_counts_by(
        {name: df.toDF("key") for name, df in key_dfs.items()}, ["key"]
    )
    return key_counts_df.agg(array(stats_structs).alias("report")).select(
        inline("report")
    )
