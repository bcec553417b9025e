"""Reconcile computed totals against external control totals.

Both operators expect ``computed_df`` to be pre-aggregated to one row per key. Joining detail rows
first would shuffle all of them, and duplicate control rows would inflate the sums.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, inline, lit, when

from touchline.functions.numbers import AMOUNT_TYPE
from touchline.operators.reshape import make_struct


def find_value_mismatches(
    computed_df: DataFrame,
    control_df: DataFrame,
    key_cols: Sequence[str],
    measure: str,
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Return distinct control values (``official``) that differ from the key's ``computed`` value.

    Unmatched keys and null values are ignored; use ``find_discrepancies`` to report those too.
    ``label_cols`` are extra control columns to report by, such as the source's spelling of a name.
    """
    control_values_df = control_df.select(
        *key_cols, *label_cols, col(measure).alias("official")
    ).distinct()
    totals_df = computed_df.select(*key_cols, col(measure).alias("computed"))
    return (
        control_values_df.join(totals_df, list(key_cols))
        .filter(col("computed") != col("official"))
        .select(*key_cols, *label_cols, "computed", "official")
    )


def find_discrepancies(
    computed_df: DataFrame,
    control_df: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return all discrepancies for each key as (measure, problem, computed, official) rows.

    A key that cannot be compared gets one row with measure '*' and the problem 'no_facts',
    'no_control' or 'repeated_control'. Other keys get one 'differs' row per mismatched measure,
    using null-safe equality.
    """
    control_totals_df = control_df.groupBy(*key_cols).agg(
        count("*").alias("_claims"),
        *[F.max(name).alias(f"_{name}") for name in measures],
    )
    joined_df = computed_df.withColumn("_has_facts", lit(True)).join(
        control_totals_df, list(key_cols), "full_outer"
    )
    key_problem = (
        when(col("_has_facts").isNull(), "no_facts")
        .when(col("_claims").isNull(), "no_control")
        .when(col("_claims") > 1, "repeated_control")
    )
    is_mismatch = {name: ~col(name).eqNullSafe(col(f"_{name}")) for name in measures}
    mismatch_structs = [
        when(
            is_mismatch[name],
            _discrepancy_struct(name, "differs", col(name), col(f"_{name}")),
        )
        for name in measures
    ]
    discrepancies = when(
        key_problem.isNull(), array_compact(array(mismatch_structs))
    ).otherwise(array(_discrepancy_struct("*", key_problem, lit(None), lit(None))))
    unreconciled_df = joined_df.filter(
        key_problem.isNotNull() | reduce(or_, is_mismatch.values())
    )
    return unreconciled_df.select(*key_cols, inline(discrepancies))


def _discrepancy_struct(
    measure: str, problem: Column | str, computed: Column, official: Column
) -> Column:
    return make_struct(
        measure=measure,
        problem=problem,
        computed=computed.cast(AMOUNT_TYPE),
        official=official.cast(AMOUNT_TYPE),
    )
