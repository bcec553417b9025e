"""Per-tile candidate filtering and verification for the Jaccard join (Xiao et al. 2008)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import counts_to_offsets, concat_ranges

LINKS_SCHEMA = "class_id bigint, other_id bigint, intersection bigint, union bigint"
FOREST_SCHEMA = "set_id bigint, root bigint, links bigint"

_SUFFIX_PARTS = 4


class Tile:
    """A bounded group of shingle sets, sorted by size, with an inverted index of their prefixes.

    Each row holds its ``shared`` shingles, its probe and index prefix lengths (0 if it does not
    have that role in this tile), and the prefix positions ``owned`` by the tile.
    """

    def __init__(self, rows: pa.Table, threshold_percent: int) -> None:
        self._rows = rows.sort_by(
            [("n_shingles", "ascending"), ("set_id", "ascending")]
        )
        self._percent = threshold_percent
        self._sizes = self._rows["n_shingles"].to_numpy()
        shared = self._rows["shared"].combine_chunks()
        lengths = shared.value_lengths().to_numpy()
        self._bounds = counts_to_offsets(lengths)
        self._shingles = shared.flatten().to_numpy()
        self._holders = np.repeat(np.arange(len(lengths)), lengths)
        distinct_shingles, self._ranks = np.unique(self._shingles, return_inverse=True)
        self._rank_count = len(distinct_shingles)
        self._by_holder = self._holders * self._rank_count + self._ranks

        indexed_pos = concat_ranges(self._bounds[:-1], self._rows["indexed"].to_numpy())
        self._postings = indexed_pos[
            np.argsort(self._shingles[indexed_pos], kind="stable")
        ]
        self._posted = self._shingles[self._postings]

    def links(self) -> pa.Table:
        """Return the similar pairs assigned to this tile."""
        matches = [np.stack(np.broadcast_arrays(*match)) for match in self._matches()]
        probes, neighbours, overlaps = np.hstack([np.empty((3, 0), np.int64), *matches])
        return pa.table(
            {
                "class_id": self._rows["doc_id"].take(neighbours),
                "other_id": self._rows["doc_id"].take(probes),
                "intersection": overlaps,
                "union": self._sizes[probes] + self._sizes[neighbours] - overlaps,
            }
        )

    def forest(self) -> pa.Table:
        """Summarise ``links`` per set: its smallest connected set ID and linked document count."""
        set_ids = self._rows["set_id"].to_numpy()
        doc_counts = self._rows["copies"].to_numpy()
        roots = set_ids.copy()
        n_links = np.zeros_like(doc_counts)
        for probe, neighbours, _ in self._matches():
            n_links[probe] += doc_counts[neighbours].sum()
            n_links[neighbours] += doc_counts[probe]
            roots_to_merge = np.unique(roots[np.append(neighbours, probe)])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"set_id": set_ids, "root": roots, "links": n_links}).filter(
            n_links > 0
        )

    def _matches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row index, indices of similar earlier rows, overlaps) for each matching row."""
        for probe, prefix_length in enumerate(self._rows["probing"].to_pylist()):
            if not probe or not prefix_length:
                continue
            probe_pos, cand_pos = self._first_common(probe, prefix_length)
            if not len(probe_pos):
                continue
            size_sums = self._sizes[probe] + self._sizes[self._holders[cand_pos]]
            min_overlap = -(-self._percent * size_sums // (100 + self._percent))
            for bound_fn in (self._positional_bound, self._suffix_bound, self._overlap):
                overlap = bound_fn(probe, probe_pos, cand_pos)
                mask = overlap >= min_overlap
                probe_pos = probe_pos[mask]
                cand_pos = cand_pos[mask]
                min_overlap = min_overlap[mask]
            if len(cand_pos):
                yield probe, self._holders[cand_pos], overlap[mask]

    def _first_common(
        self, probe: int, prefix_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the first common shingle in the probe and each candidate.

        A pair matches on every prefix shingle it shares, possibly in several tiles. It is a
        candidate only in the tile that owns the first of them, so it is verified once.
        """
        prefix = self._shingles[self._bounds[probe] :][:prefix_length]
        starts = np.searchsorted(self._posted, prefix)
        counts = np.searchsorted(self._posted, prefix, "right") - starts
        prefix_pos = np.repeat(np.arange(prefix_length), counts)
        cand_pos = self._postings[concat_ranges(starts, counts)]

        cand_rows = self._holders[cand_pos]
        min_row = np.searchsorted(
            self._sizes, -(-self._percent * self._sizes[probe] // 100)
        )
        eligible = np.flatnonzero((cand_rows >= min_row) & (cand_rows < probe))
        first_hits = eligible[np.unique(cand_rows[eligible], return_index=True)[1]]
        is_owned = np.zeros(prefix_length, bool)
        is_owned[self._rows["owned"][probe].values.to_numpy()] = True
        first_hits = first_hits[is_owned[prefix_pos[first_hits]]]
        return self._bounds[probe] + prefix_pos[first_hits], cand_pos[first_hits]

    def _positional_bound(
        self, probe: int, probe_pos: np.ndarray, cand_pos: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by the shorter suffix starting at the first common shingle."""
        return np.minimum(
            self._bounds[probe + 1] - probe_pos, self._ends(cand_pos) - cand_pos
        )

    def _suffix_bound(
        self, probe: int, probe_pos: np.ndarray, cand_pos: np.ndarray
    ) -> np.ndarray:
        """Split both suffixes at pivot shingles from the probe and sum the positional bounds."""
        start = probe_pos.max(initial=self._bounds[probe])
        end = self._bounds[probe + 1]
        pivots = start + (end - start) * np.arange(1, _SUFFIX_PARTS) // _SUFFIX_PARTS
        search_keys = (
            self._holders[cand_pos, None] * self._rank_count + self._ranks[pivots]
        )
        probe_splits = [probe_pos, np.tile(np.append(pivots, end), (len(probe_pos), 1))]
        cand_splits = [
            cand_pos,
            np.searchsorted(self._by_holder, search_keys),
            self._ends(cand_pos),
        ]
        lengths = [
            np.diff(np.column_stack(splits)) for splits in (probe_splits, cand_splits)
        ]
        return np.minimum(*lengths).sum(axis=1)

    def _overlap(
        self, probe: int, probe_pos: np.ndarray, cand_pos: np.ndarray
    ) -> np.ndarray:
        in_probe = np.zeros(self._rank_count, bool)
        in_probe[self._ranks[self._bounds[probe] : self._bounds[probe + 1]]] = True
        lengths = self._ends(cand_pos) - cand_pos
        is_common = in_probe[self._ranks[concat_ranges(cand_pos, lengths)]]
        return np.add.reduceat(
            is_common, counts_to_offsets(lengths)[:-1], dtype=np.int64
        )

    def _ends(self, positions: np.ndarray) -> np.ndarray:
        return self._bounds[self._holders[positions] + 1]
