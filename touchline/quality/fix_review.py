"""Checks that the recorded manual fixes are still valid and still affect the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from touchline.deliveries import lines
from touchline.functions.columns import not_null
from touchline.functions.numbers import null_to_zero
from touchline.model.repairs import ALIASED_COLUMNS
from touchline.operators.integrity import row_counts_by
from touchline.operators.joins import join_lookup
from touchline.operators.reshape import explode_structs, make_struct, union_all
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import materialize
from touchline.sources.tables import Tables

_GOAL = "goal"

# For each kind of fix, the reference table and column that must contain its target.
_REFERENCE_COLUMNS = {
    _GOAL: ("match_results", "match_no"),
    "team": ("teams", "team_name"),
    "stadium": ("venues", "stadium_name"),
}


def verify_fixes(tables: Tables) -> DataFrame:
    """Return one row per fix, counting the cells it changes in the stored tables and latest files.

    ``status`` is the first that applies: 'ignored' if the fix is incomplete or of an unknown kind,
    'overruled' if a later fix supersedes it, 'unknown_target', 'merges_known' if it renames one
    registered name to another, 'unused' if it changes no stored cell, otherwise 'applies'.
    """
    is_goal = col("kind") == _GOAL

    def select_by_kind(number_col: str, name_col: str) -> Column:
        return when(is_goal, _cast_to_string(number_col)).otherwise(col(name_col))

    mapping_cols = {
        "subject": select_by_kind("goal_no", "wrong_name"),
        "target": select_by_kind("match_no", "right_name"),
    }
    fixes = tables["fixes"].withColumns(mapping_cols)
    is_valid = col("kind").isin(*_REFERENCE_COLUMNS) & not_null(*mapping_cols)
    active_fixes = materialize(
        fixes.filter(is_valid)
        .groupBy("kind", "subject")
        .agg(
            F.max("fix_id").alias("fix_id"), max_by("target", "fix_id").alias("target")
        )
    )

    def find_changed_cells(goals: DataFrame, matches: DataFrame) -> DataFrame:
        matched_cells = _cells(goals, matches).join(active_fixes, ["kind", "subject"])
        return matched_cells.filter(~col("value").eqNullSafe(col("target")))

    latest_dfs = (
        _get_latest_file_rows(tables["feed_lines"], f)
        for f in (lines.GOALS_FILE, lines.MATCHES_FILE)
    )
    changed_cells = {
        "stored_cells": find_changed_cells(tables["goals"], tables["match_results"]),
        "delivered_cells": find_changed_cells(*latest_dfs),
    }
    renames_known_name = (
        ~is_goal & col("knows_subject") & (col("subject") != col("target"))
    )
    status = (
        when(~is_valid, "ignored")
        .when(col("knows_target").isNull(), "overruled")
        .when(~col("knows_target"), "unknown_target")
        .when(renames_known_name, "merges_known")
        .when(col("stored_cells").isNull(), "unused")
        .otherwise("applies")
    )
    return (
        fixes.join(_check_fix_references(active_fixes, tables), "fix_id", "left")
        .join(row_counts_by(changed_cells, ["fix_id"]), "fix_id", "left")
        .select(
            "fix_id",
            "kind",
            *[null_to_zero(c).alias(c) for c in changed_cells],
            status.alias("status"),
        )
    )


def _cast_to_string(column: str) -> Column:
    return col(column).cast("string")


def _cells(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Unpivot every cell that a fix could change into a (kind, subject, value) row."""
    name_structs = [
        make_struct(kind=kind, subject=col(name), value=col(name))
        for kind, columns in ALIASED_COLUMNS.items()
        for name in columns
    ]
    goal_struct = make_struct(
        kind=_GOAL,
        subject=_cast_to_string("goal_no"),
        value=_cast_to_string("match_no"),
    )
    return matches.select(explode_structs(name_structs)).unionByName(
        goals.select(explode_structs([goal_struct]))
    )


def _get_latest_file_rows(feed_lines: DataFrame, file_name: str) -> DataFrame:
    """Parse the well-formed lines of each edition's latest ``file_name``, even if the file is invalid."""
    file_lines = feed_lines.filter(col("file_name") == file_name)
    latest_id = max_by("delivery_id", struct("issued_at", "delivery_id")).alias(
        "delivery_id"
    )
    latest_df = file_lines.groupBy(*EDITION_COLUMNS).agg(latest_id)
    return lines.parse_valid_lines(
        join_lookup(file_lines, latest_df, latest_df.columns, "left_semi"), file_name
    )


def _check_fix_references(active_fixes: DataFrame, tables: Tables) -> DataFrame:
    """Flag whether each fix's subject and target exist in its reference table."""
    reference_values = union_all(
        tables[table].select(
            lit(kind).alias("kind"), _cast_to_string(column).alias("value")
        )
        for kind, (table, column) in _REFERENCE_COLUMNS.items()
    )
    lookup_df = reference_values.distinct().withColumn("is_known", lit(True))
    flags = []
    for field in ("subject", "target"):
        active_fixes = join_lookup(
            active_fixes,
            lookup_df.toDF("kind", field, f"knows_{field}"),
            ["kind", field],
        )
        flags.append(col(f"knows_{field}").isNotNull().alias(f"knows_{field}"))
    return active_fixes.select("fix_id", *flags)
