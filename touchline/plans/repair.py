"""Write the repaired tables and their change log alongside the raw tables."""

from touchline.model.repairs import change_log, repair_goals, repair_matches
from touchline.sources.store import TableStore
from touchline.sources.tables import Tables


def stage_repairs(tables: Tables, store: TableStore) -> None:
    """Stage ``repaired_goals``, ``repaired_matches`` and ``change_log`` without committing them.

    Repairs always start from the raw tables because a second pass would follow chained aliases.
    """
    goals_df = tables["goals"]
    matches_df = tables["match_results"]
    fixes_df = tables["fixes"]
    store.replace_all(
        {
            "repaired_goals": repair_goals(goals_df, fixes_df, sieved=True),
            "repaired_matches": repair_matches(matches_df, fixes_df, sieved=True),
            "change_log": change_log(goals_df, matches_df, fixes_df),
        }
    )


def repair_sources(tables: Tables, target: str) -> TableStore:
    """Replace the repaired tables and the change log in ``target``."""
    store = TableStore(tables["fixes"].sparkSession, target)
    stage_repairs(tables, store)
    store.commit()
    return store
