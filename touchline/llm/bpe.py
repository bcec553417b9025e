"""Byte-level byte pair encoding (BPE) and decoding with a given rank table.

Text is pre-tokenized into pieces. Within each piece, the adjacent pair forming the lowest-ranked
token is merged, leftmost first, until no merges remain. A segment tree over the piece's byte
positions keeps that pair at its root, so a piece of n bytes takes O(n log n) steps at worst.
"""

import base64
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from touchline.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    map_texts,
    concat_ranges,
    get_bytes_and_offsets,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces are deduplicated within a slice of this size, so each distinct piece is merged once.
_SLICE_BYTES = 4 << 20
_MAX_LEAVES_PER_BATCH = 1 << 16
_MAX_VECTORIZED_DEPTH = 11
_NO_PAIR = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary ordered by rank, which is also the token id. All 256 bytes must be tokens."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(ranks) < len(tokens) or any(
            bytes([value]) not in ranks for value in range(256)
        ):
            raise ValueError("tokens must be distinct and include every single byte")
        self._tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (_NO_PAIR << 32, _NO_PAIR)]
        ).T.copy()

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Only the driver needs the file."""
        with open(path, "rb") as rank_file:
            records = [line.split() for line in rank_file if line.strip()]
        tokens = {int(rank): base64.b64decode(token) for token, rank in records}
        if tokens.keys() != set(range(len(records))):
            raise ValueError(f"the ranks in {path} must count from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``_NO_PAIR`` if it cannot be merged."""
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_PAIR
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        words, word_offsets = _split_before_spaces(texts)
        words = words.dictionary_encode()
        word_pieces = list(
            map(regex.compile(SPLIT_PATTERN).findall, words.dictionary.to_pylist())
        )
        word_pieces = pa.array(word_pieces, pa.list_(pa.string()))
        pieces = word_pieces.flatten().cast(pa.binary()).dictionary_encode()
        ids_by_piece = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        ids_by_word = _joined(ids_by_piece, word_pieces.offsets.to_numpy()).take(
            words.indices
        )
        return _joined(ids_by_word, word_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes, preserving nulls. Raises on an unknown id."""
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(
            to_list_array(self._tokens.take(ids.flatten()), offsets), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Look up pieces that are already tokens, and merge the rest in batches by length."""
        data, offsets = get_bytes_and_offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), -1)
        ids[starts] = matched_ids = (
            pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        )
        depths = np.where(matched_ids < 0, np.frexp(lengths - 1)[1], 0)
        is_long = depths > _MAX_VECTORIZED_DEPTH
        merge_ranks = (
            dict(zip(self._pairs.tolist(), self._merged.tolist()))
            if is_long.any()
            else {}
        )
        for piece in np.flatnonzero(is_long):
            positions = slice(offsets[piece], offsets[piece + 1])
            ids[positions] = _merge_long_piece(
                merge_ranks, self.byte_ids[data[positions]], int(depths[piece])
            )
        for depth in np.unique(depths[(matched_ids < 0) & ~is_long]).tolist():
            bucket = np.flatnonzero(depths == depth)
            batch_size = max(1, _MAX_LEAVES_PER_BATCH >> depth)
            for batch_start in range(0, len(bucket), batch_size):
                batch = bucket[batch_start : batch_start + batch_size]
                positions = concat_ranges(starts[batch], lengths[batch])
                ids[positions] = _merge_vectorized(
                    self, self.byte_ids[data[positions]], lengths[batch], depth
                )
        is_token_start = ids >= 0
        return to_list_array(
            ids[is_token_start].astype(np.int32),
            counts_to_offsets(is_token_start)[offsets],
        )


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``token_ids``. Empty text produces an empty array.

    There are no special tokens: special token strings are encoded as ordinary text.
    """
    ids = map_texts("text", vocabulary.encode, "array<int>", _SLICE_BYTES)
    return documents.select("doc_id", ids.alias("token_ids"))


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to bytes. A complete text decodes to its UTF-8 bytes."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                vocabulary.decode(ids[i : i + 256]) for i in range(0, len(ids), 256)
            )

    return arrow_udf(decode, "binary")(token_ids)


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    digest_fn: Callable[[bytes], bytes] = bytes,
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids``, ``decoded`` and ``n_tokens``.

    The ids are packed as little-endian uint32, the format that trainers memory-map. ``digest_fn``
    is applied to both the packed ids and the decoded bytes within the task, so callers that need
    only digests avoid copying several times the text size to the JVM.
    """

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        packed = pa.array(
            [digest_fn(row.values.to_numpy().astype("<u4").tobytes()) for row in ids]
        )
        decoded = pa.array([digest_fn(row.as_py()) for row in vocabulary.decode(ids)])
        pa.default_memory_pool().release_unused()
        fields = [packed, decoded, ids.value_lengths().cast(pa.int64())]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded", "n_tokens"])

    return_type = "struct<ids: binary, decoded: binary, n_tokens: bigint>"
    result = map_texts("text", encode_and_decode, return_type, _SLICE_BYTES)
    return documents.select("doc_id", result.alias("trip")).select("doc_id", "trip.*")


class SegmentTrees:
    """One segment tree per piece, stored contiguously so operations vectorize across trees.

    Each leaf stores ``rank << depth | position`` and each internal node the minimum of its leaves.
    The root therefore holds the lowest rank, with ties broken by leftmost position.
    """

    def __init__(self, ranks: np.ndarray, depth: int) -> None:
        self._depth, self._leaves = depth, 1 << depth
        self._levels = np.arange(depth + 1)[:, None]
        nodes = np.zeros((len(ranks) >> depth, 2 * self._leaves), np.int64)
        nodes[:, self._leaves :] = ranks.reshape(-1, self._leaves) << depth
        nodes[:, self._leaves :] |= np.arange(self._leaves)
        for width in (1 << level for level in reversed(range(depth))):
            children = nodes[:, 2 * width : 4 * width]
            nodes[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()

    def least(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's minimum rank and the global index of the leaf that holds it."""
        roots = self.nodes[(tree_indices << self._depth + 1) + 1]
        return (
            roots >> self._depth,
            tree_indices << self._depth | roots & self._leaves - 1,
        )

    def update(self, leaves: np.ndarray, ranks: np.ndarray | int) -> None:
        """Update at most one leaf per tree and propagate the change to the root."""
        positions = leaves & self._leaves - 1
        tree_offsets = 2 * (leaves - positions)
        path = (self._leaves + positions) >> self._levels
        values = np.empty_like(path)
        values[0] = ranks << self._depth | positions
        values[1:] = self.nodes[tree_offsets + (path[:-1] ^ 1)]
        self.nodes[tree_offsets + path] = np.minimum.accumulate(values)


def _merge_vectorized(
    vocabulary: Vocabulary, ids: np.ndarray, lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Merge pieces of up to ``2 ** depth`` bytes. Return the token starting at each byte, or -1."""
    pieces = np.arange(len(lengths))
    used_leaves = concat_ranges(pieces << depth, lengths)
    total_leaves = len(lengths) << depth
    tokens = np.full(total_leaves, -1)
    ranks = np.full(total_leaves, _NO_PAIR)
    prev_leaf = np.arange(total_leaves) - 1
    next_leaf = np.arange(total_leaves) + 1
    prev_leaf[pieces << depth] = next_leaf[(pieces << depth) + lengths - 1] = -1

    def get_merge_ranks(leaves: np.ndarray) -> np.ndarray:
        following = next_leaf[leaves]
        return vocabulary.merged(
            tokens[leaves], np.where(following < 0, -1, tokens[following])
        )

    tokens[used_leaves] = ids
    ranks[used_leaves] = get_merge_ranks(used_leaves)
    trees = SegmentTrees(ranks, depth)
    while True:
        rank, left = trees.least(pieces)
        if not (can_merge := rank < _NO_PAIR).all():
            pieces = pieces[can_merge]
            rank = rank[can_merge]
            left = left[can_merge]
            if not len(pieces):
                return tokens[used_leaves]
        right = next_leaf[left]
        preceding, following = prev_leaf[left], next_leaf[right]
        tokens[left], tokens[right], next_leaf[left] = rank, -1, following
        prev_leaf[following[following >= 0]] = left[following >= 0]
        preceding = preceding[preceding >= 0]
        trees.update(right, _NO_PAIR)
        trees.update(left, get_merge_ranks(left))
        trees.update(preceding, get_merge_ranks(preceding))


def _merge_long_piece(
    merge_ranks: dict[int, int], ids: np.ndarray, depth: int
) -> np.ndarray:
    """Merge one very long piece. Such pieces are too rare to benefit from ``_merge_vectorized``."""
    num_leaves = 1 << depth
    tokens = memoryview(np.append(ids, -1))
    prev_leaf, next_leaf = (
        memoryview(np.arange(len(tokens)) + step) for step in (-1, 1)
    )

    def get_merge_rank(leaf: int) -> int:
        return merge_ranks.get(tokens[leaf] << 32 | tokens[next_leaf[leaf]], _NO_PAIR)

    ranks = np.full(num_leaves, _NO_PAIR)
    ranks[: len(ids)] = np.fromiter(map(get_merge_rank, range(len(ids))), np.int64)
    nodes = memoryview(SegmentTrees(ranks, depth).nodes)
    while (rank := nodes[1] >> depth) < _NO_PAIR:
        left = nodes[1] & num_leaves - 1
        right = next_leaf[left]
        tokens[left], tokens[right], next_leaf[left] = rank, -1, next_leaf[right]
        prev_leaf[next_leaf[left]] = left
        for leaf in (right, left, max(prev_leaf[left], 0)):
            node = num_leaves + leaf
            min_value = get_merge_rank(leaf) << depth | leaf
            while node and nodes[node] != min_value:
                nodes[node] = min_value
                node, min_value = node >> 1, min(min_value, nodes[node ^ 1])
    return np.asarray(tokens)[:-1]


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space adjacent to a visible ASCII character, which is always a piece boundary.

    Most of the resulting words are duplicates, so the split regex runs on only a fraction of the text.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _joined(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])
