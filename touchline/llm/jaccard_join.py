"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Uses prefix filtering: with shingles ordered rarest first, two similar sets must share a shingle
within short prefixes. Identical sets are deduplicated before the join. Prefix shingles with the
same minimum set ID form a *cell*, so a set is shuffled once per cell rather than once per shingle.
Large cells are split into *tiles* of bounded size. Candidate pairs are generated, filtered and
verified entirely within a tile's task.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_union,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.functions.numbers import null_to_zero
from touchline.llm.components import find_component_roots
from touchline.llm.jaccard_filters import FOREST_SCHEMA, LINKS_SCHEMA, Tile
from touchline.llm.rows import select_rows_by_key
from touchline.llm.shingle_sets import build_ordered_shingle_sets
from touchline.operators.joins import join_lookup
from touchline.operators.reshape import explode_structs, make_struct
from touchline.sources.scratch import MaterializeFn, materialize, workspace

# Each set counts as at least this many shingles, which also bounds the number of pairs per tile.
_MIN_LOAD = 256
# Up to this many tiles per side, comparing all pairs in a cell is cheaper than a second pass.
_SMALL_GRID = 3

_GRID_COLUMNS = ("cell", "part")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than
    ``shingle_words`` is treated as a single shingle; a text without words matches nothing.
    Shingles are compared by 56-bit hashes. ``block_bytes`` and ``tile_shingles`` control task size
    and never affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_bytes: int = 16 << 20
    tile_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def components(self, documents: DataFrame, count_links: bool = True) -> DataFrame:
        """Assign each document to a connected component of near-duplicates.

        Returns one row per document: doc_id, n_shingles, component_id, n_links, kept and row_key.
        ``component_id`` is the smallest ID in the component, and ``n_links`` counts the other rows
        similar to this one. ``kept`` marks each component's smallest ``row_key``.

        Counting links requires verifying every similar pair. With ``count_links=False`` the count
        is null and the components are the same, but a large near-duplicate group takes linear time.
        """
        with workspace(documents.sparkSession) as save:
            members, sets = self._sets(documents, save)
            cells = save(self._cells(sets))
            set_info = sets.select("set_id", "digest", "first", "copies")
            if count_links:
                forests = save(self._join(sets, cells, Tile.forest, FOREST_SCHEMA))
                roots = find_component_roots(forests.select("set_id", "root"), save)
                link_counts = forests.groupBy("set_id").agg(
                    F.sum("links").alias("links")
                )
                set_info = set_info.join(link_counts, "set_id", "left")
                n_links = null_to_zero("links") + null_to_zero(col("copies") - 1)
            else:
                roots, n_links = self._roots(sets, cells, save), lit(None).cast(
                    "bigint"
                )
            sets_with_root = save(_with_root(set_info, roots))
            representatives = sets_with_root.groupBy("root").agg(
                F.min("first").alias("head")
            )
            classes = join_lookup(sets_with_root, representatives, ["root"])
            representative_key = coalesce("head", "row_key")
            return materialize(
                _with_class(members, classes).select(
                    "row_key.doc_id",
                    "n_shingles",
                    representative_key["doc_id"].alias("component_id"),
                    n_links.alias("n_links"),
                    (representative_key == col("row_key")).alias("kept"),
                    "row_key",
                )
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return the first row of each connected component, with all its columns."""
        representatives = self.components(documents, count_links=False).filter("kept")
        return select_rows_by_key(
            documents, representatives.select("row_key").distinct()
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the similar pairs of distinct shingle sets and the document-to-set mapping.

        A set is identified by its smallest doc_id. The first DataFrame is (class_id, other_id,
        intersection, union) with one row per pair, and the second is (doc_id, class_id).
        """
        with workspace(documents.sparkSession) as save:
            members, sets = self._sets(documents, save)
            links = self._join(sets, save(self._cells(sets)), Tile.links, LINKS_SCHEMA)
            membership = _with_class(members, sets.select("digest", "first")).select(
                "row_key.doc_id",
                coalesce("first", "row_key")["doc_id"].alias("class_id"),
            )
            return materialize(links), materialize(membership)

    def _sets(
        self, documents: DataFrame, save: MaterializeFn
    ) -> tuple[DataFrame, DataFrame]:
        """Return the per-document shingle sets and the distinct sets that may have a match."""
        members = save(
            build_ordered_shingle_sets(
                documents, self.shingle_words, self.percent, self.block_bytes
            )
        )
        sets = (
            members.filter(col("digest").isNotNull())
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("row_key").alias("first"),
                count("*").alias("copies"),
                any_value("shared").alias("shared"),
            )
        )
        return members, save(sets.withColumn("set_id", monotonically_increasing_id()))

    def _prefixes(self) -> tuple[Column, Column]:
        """Return the probe and index prefix lengths, counted in shared shingles.

        The index prefix can be shorter because a set is only probed by sets at least as large.
        """
        size = col("n_shingles")

        def get_prefix_length(divisor: int) -> Column:
            length = call_function("div", size * (100 - self.percent), lit(divisor)) + 1
            return greatest(length - size + F.size("shared"), lit(0)).cast("int")

        return get_prefix_length(100), get_prefix_length(100 + self.percent)

    def _cells(self, sets: DataFrame) -> DataFrame:
        """Assign sets to cells by prefix shingle: one row per (cell, set), generating no pairs."""
        probe_length, index_length = self._prefixes()
        load = greatest(F.size("shared"), lit(_MIN_LOAD))
        postings = sets.select(
            "set_id",
            least(load, lit(self.tile_shingles)).alias("load"),
            index_length.alias("indexed"),
            F.slice("shared", 1, probe_length).alias("prefix"),
        ).select(
            "set_id", "load", "indexed", posexplode("prefix").alias("at", "shingle")
        )
        is_indexed = bool_or(col("at") < col("indexed"))
        shingle_cells = (
            postings.groupBy("shingle")
            .agg(when(is_indexed & (count("*") > 1), F.min("set_id")).alias("cell"))
            .filter(col("cell").isNotNull())
        )
        return (
            join_lookup(postings, shingle_cells, ["shingle"], "inner")
            .groupBy("cell", "set_id", "load")
            .agg(collect_list("at").alias("owned"), is_indexed.alias("is_indexed"))
            .withColumns({"part": lit(0), "probes": lit(True)})
        )

    def _tiles_for(self, load: Column) -> Column:
        return ceil(F.sum(load) / self.tile_shingles).cast("int")

    def _roots(
        self, sets: DataFrame, cells: DataFrame, save: MaterializeFn
    ) -> DataFrame:
        """Find the exact component roots, skipping pairs already known to be connected.

        The first pass compares the sets in a large cell only with its pivots, a sample the size of
        one tile, which connects most of a near-duplicate group. The second pass compares all
        remaining pairs except those within the cell's largest component, which are redundant.
        """

        def find_edges(candidates: DataFrame) -> DataFrame:
            return self._join(sets, candidates, Tile.forest, FOREST_SCHEMA).select(
                "set_id", "root"
            )

        grid_sizes = cells.groupBy("cell").agg(
            self._tiles_for(col("load")).alias("side")
        )
        large_cells = save(grid_sizes.filter(col("side") > _SMALL_GRID))
        if large_cells.isEmpty():
            return find_component_roots(find_edges(cells), save)
        sized_cells = cells.join(large_cells, "cell", "left")
        is_pivot = col("side").isNull() | (xxhash64("set_id") % col("side") == 0)
        roots = find_component_roots(
            find_edges(save(_restrict_candidate_pairs(sized_cells, is_pivot))), save
        )

        non_pivots = save(_with_root(sized_cells.filter(~is_pivot), roots))
        counts = non_pivots.groupBy("cell", "root").count()
        largest = counts.groupBy("cell").agg(
            F.max(struct("count", "root")).alias("largest")
        )
        outside_largest = col("root") != col("largest.root")
        remaining = save(
            _restrict_candidate_pairs(
                join_lookup(non_pivots, largest, ["cell"], "inner"), outside_largest
            )
        )
        return find_component_roots(roots.union(find_edges(remaining)), save)

    def _join(
        self,
        sets: DataFrame,
        cells: DataFrame,
        tile_fn: Callable[[Tile], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Partition each cell into a grid of tiles and apply ``tile_fn`` to each tile.

        A set probes every tile in its grid row and is indexed in every tile in its grid column.
        """

        def map_axis(count_col: str, make_tile: Callable[[Column], Column]) -> Column:
            return transform(sequence(lit(0), col(count_col) - 1), make_tile)

        is_probe = col("probes")
        is_indexed = col("is_indexed")
        load = col("load")
        grids = cells.groupBy(*_GRID_COLUMNS).agg(
            self._tiles_for(when(is_probe, load)).alias("rows"),
            self._tiles_for(when(is_indexed, load)).alias("columns"),
        )
        row, column = (
            pmod(F.hash("set_id"), count_col) for count_col in ("rows", "columns")
        )
        row_tiles = map_axis("columns", lambda i: make_struct(row=row, column=i))
        column_tiles = map_axis("rows", lambda i: make_struct(row=i, column=column))
        all_tiles = array_union(row_tiles, column_tiles)
        tiles = (
            when(~is_probe, column_tiles)
            .when(~is_indexed, row_tiles)
            .otherwise(all_tiles)
        )
        assignments = join_lookup(cells, grids.dropna(), _GRID_COLUMNS, "inner").select(
            "*", inline(tiles)
        )

        probe_length, index_length = self._prefixes()
        rows = assignments.join(sets, "set_id").select(
            *[
                *_GRID_COLUMNS,
                "row",
                "column",
                "set_id",
                "first.doc_id",
                "n_shingles",
                "copies",
            ],
            *["shared", "owned"],
            when(is_probe & (col("row") == row), probe_length)
            .otherwise(0)
            .alias("probing"),
            when(is_indexed & (col("column") == column), index_length)
            .otherwise(0)
            .alias("indexed"),
        )
        threshold_percent = self.percent
        return rows.groupBy(*_GRID_COLUMNS, "row", "column").applyInArrow(
            lambda table: tile_fn(Tile(table, threshold_percent)), schema
        )


def _restrict_candidate_pairs(cells: DataFrame, is_selected: Column) -> DataFrame:
    """Restrict each cell to pairs that include a selected set, without generating the pairs.

    In part 0 the selected sets probe all sets; in part 1 the rest probe the selected sets.
    """
    is_indexed = col("is_indexed")
    parts = [
        make_struct(part=0, probes=is_selected, is_indexed=is_indexed),
        make_struct(part=1, probes=~is_selected, is_indexed=is_indexed & is_selected),
    ]
    roles = cells.select("cell", "set_id", "load", "owned", explode_structs(parts))
    return roles.filter(col("probes") | is_indexed)


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's set, defaulting to its own ``set_id``."""
    joined = df.join(roots.toDF("set_id", "root"), "set_id", "left")
    return joined.withColumn("root", coalesce("root", "set_id"))


def _with_class(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Join each document to its set's columns. Documents with a null digest skip the shuffle."""
    members = members.drop("shared")
    has_null_digest = col("digest").isNull()
    joined = join_lookup(members.filter(~has_null_digest), classes, ["digest"], "inner")
    return joined.unionByName(members.filter(has_null_digest), allowMissingColumns=True)
