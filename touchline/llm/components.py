"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014).

Each step aggregates a minimum per node and joins it back, so adjacency lists are never collected.
The edge count never grows, and a path of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from touchline.operators.joins import join_lookup
from touchline.operators.reshape import explode_structs, make_struct
from touchline.sources.scratch import MaterializeFn, materialize


def find_component_roots(
    edges: DataFrame, materialize_fn: MaterializeFn = materialize
) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    ``edges`` must have two non-null columns. Self-loops, duplicates and direction are ignored.
    """
    non_loop_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    oriented_edges = non_loop_edges.select(
        greatest("one", "other"), least("one", "other")
    )
    current_edges = materialize_fn(oriented_edges.toDF("node", "root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize_fn(_small_star(_large_star(current_edges)))
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, root = col("node"), col("root")
    return edges.select(
        explode_structs(
            [make_struct(node=node, other=root), make_struct(node=root, other=node)]
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    not_converged = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        edges_by_node.agg(not_converged.alias("unsettled")).filter("unsettled").count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    new_root = coalesce("lowest", "root").alias("root")
    return join_lookup(edges, min_neighbours, ["root"]).select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, min_neighbours, ["node"])
        .select(source_node, "lowest")
        .toDF("node", "root")
        .distinct()
    )
