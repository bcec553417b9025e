"""Data cleaning transformations that leave the input unmodified and can be replayed at any time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, map_from_entries, struct

from touchline.functions.text import name_key, nullable_name_key, title_case
from touchline.operators.joins import join_lookup, build_bitmap_filter
from touchline.operators.reshape import explode_structs, make_struct


def normalize_keys(
    df: DataFrame, keys: Mapping[str, str], nullable: bool = False
) -> DataFrame:
    """Add normalized name keys. ``keys`` maps each new key column to its source name column."""
    key_fn = nullable_name_key if nullable else name_key
    return df.withColumns({key: key_fn(column) for key, column in keys.items()})


def canonicalize_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Title-case categorical columns so that values differing only in case become equal."""
    return df.withColumns({name: title_case(col(name)) for name in columns})


def patch_by_key(
    df: DataFrame, key: str, column: str, patches: DataFrame, prefilter: bool = False
) -> DataFrame:
    """Overwrite ``column`` where ``key`` has a patch.

    ``patches`` has two columns: a unique key and its new, non-null value. With ``prefilter``, a
    bitmap filter limits the join to candidate rows, at the cost of a small job and a second scan.
    """
    if prefilter:
        keys = patches.toDF(key, "_patch").select(
            col(key).try_cast(df.schema[key].dataType)
        )
        is_candidate = build_bitmap_filter(keys.toDF(key))
        return df.filter(~is_candidate).union(
            patch_by_key(df.filter(is_candidate), key, column, patches)
        )
    patched = join_lookup(df, patches.toDF(key, "_patch"), [key])
    return patched.withColumn(column, coalesce("_patch", column)).select(df.columns)


def apply_aliases(
    df: DataFrame,
    key: Sequence[str],
    columns: Mapping[str, Sequence[str]],
    aliases: DataFrame,
    prefilter: bool = False,
) -> DataFrame:
    """Replace exact-match values in several columns. Aliases are not resolved transitively.

    ``aliases`` has three columns: a kind, an incorrect value (unique per kind) and its replacement.
    ``columns`` maps each kind to the columns it applies to. Values are unpivoted for the lookup, so
    full rows are shuffled only once, to join the few patches on their unique, non-null ``key``.
    See ``patch_by_key`` for ``prefilter``.
    """
    column_kinds = {name: kind for kind, names in columns.items() for name in names}
    lookup_df = aliases.toDF("_kind", "_wrong", "_right")
    if prefilter:
        is_candidate = build_bitmap_filter(
            lookup_df.select("_wrong"), among=list(column_kinds)
        )
        return df.filter(~is_candidate).union(
            apply_aliases(df.filter(is_candidate), key, columns, aliases)
        )
    cells = [
        make_struct(_kind=kind, _column=name, _wrong=col(name))
        for name, kind in column_kinds.items()
    ]
    matched = join_lookup(
        df.select(*key, explode_structs(cells)), lookup_df, ["_kind", "_wrong"], "inner"
    )
    patches = matched.groupBy(*key).agg(
        map_from_entries(collect_set(struct("_column", "_right"))).alias("_patch")
    )
    patched_cols = {name: coalesce(col("_patch")[name], name) for name in column_kinds}
    return (
        df.join(patches, list(key), "left").withColumns(patched_cols).select(df.columns)
    )
