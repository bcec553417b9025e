"""Resolve transitive replacement chains to their terminal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from touchline.functions.numbers import null_to_zero
from touchline.operators.joins import join_lookup
from touchline.sources.scratch import materialize


def resolve_chains(
    edges: DataFrame, source: str, target: str, within: Sequence[str] = ()
) -> DataFrame:
    """Resolve each source to its terminal node, the first one with no outgoing edge.

    ``edges`` must have no nulls and at most one row per ``within`` and source. In the result, target
    is the terminal node and ``hops`` the path length; both are null where ``in_loop`` is true.

    Uses pointer jumping: each self-join doubles the path length, so a chain of n edges takes about
    log2(n) iterations. Path lengths have no gaps, so if an iteration resolves no new paths, later
    ones will not either.
    """
    paths = materialize(
        edges.select(
            *within,
            source,
            target,
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    prev_unresolved = None
    num_unresolved = paths.count()
    while num_unresolved and num_unresolved != prev_unresolved:
        paths = materialize(_extend_paths(paths, source, target, within))
        prev_unresolved = num_unresolved
        num_unresolved = paths.filter(~col("ended")).count()

    is_resolved = col("ended")
    return paths.select(
        *within,
        source,
        when(is_resolved, col(target)).alias(target),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("in_loop"),
    )


def _extend_paths(
    paths: DataFrame, source: str, target: str, within: Sequence[str]
) -> DataFrame:
    """Extend each path with the path that starts at its current target."""
    next_paths = paths.toDF(*within, target, "_target", "_hops", "_ended")
    return join_lookup(paths, next_paths, [*within, target]).select(
        *within,
        source,
        coalesce("_target", target).alias(target),
        (col("hops") + null_to_zero("_hops")).alias("hops"),
        coalesce("_ended", lit(True)).alias("ended"),
    )
