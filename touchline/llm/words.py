"""Tokenize batches of text into word offsets and digests that ignore case and whitespace."""

import re
from itertools import repeat

import numpy as np
import xxhash

from touchline.llm.arrays import counts_to_offsets

# U+3000 is the highest whitespace code point, so the last entry covers all higher ones.
_IS_WORD_CHAR = np.array([not chr(code).isspace() for code in range(0x3002)])
_NON_ASCII_SPACES = [chr(code) for code in np.flatnonzero(~_IS_WORD_CHAR) if code > 127]
_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes(
    byte if byte > 127 or _IS_WORD_CHAR[byte] else _SPACE for byte in range(256)
)


def _find_word_bounds(
    in_word: np.ndarray, split_points: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, also splitting words at any interior ``split_points``."""
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    if split_points:
        interior_splits = np.compress(in_word[split_points], split_points).repeat(2)
        edges = np.insert(
            edges, np.searchsorted(edges, interior_splits), interior_splits
        )
    return edges[::2], edges[1::2]


def _find_delimiter_ends(
    delimiters: list[str] | list[bytes], text: str | bytes
) -> list[int]:
    return sorted(
        match.end()
        for delimiter in delimiters
        for match in re.finditer(re.escape(delimiter), text)
    )


class WordOffsets:
    """Word ``starts`` and ``ends`` in ``codes``, the code points of all newline-terminated texts.

    A word ends at whitespace or after any of the ``delimiters``. Text i begins at
    ``text_starts[i]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: list[str], delimiters: str = "") -> None:
        joined = "\n".join([*texts, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        split_points = _find_delimiter_ends(
            [delimiter for delimiter in delimiters if delimiter in joined], joined
        )
        self.starts, self.ends = _find_word_bounds(
            _IS_WORD_CHAR.take(self.codes, mode="clip"), split_points
        )
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def offsets(self, text_indices: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Return each word's start offset in its text, or the text length if past its last word."""
        text_ends = self.text_starts[text_indices + 1] - 1
        in_bounds = word_indices < self.bounds[text_indices + 1]
        return (
            np.where(in_bounds, self.starts[word_indices - ~in_bounds], text_ends)
            - self.text_starts[text_indices]
        )


class NormalizedWords:
    """The same words as ``WordOffsets``, lowercased and single-spaced in a UTF-8 ``buffer``."""

    def __init__(self, texts: list[str], delimiters: str = "") -> None:
        joined, lowercased = "".join(texts), [text.lower() for text in texts]
        for space in filter(joined.__contains__, _NON_ASCII_SPACES):
            lowercased = [text.replace(space, " ") for text in lowercased]
        encoded = [text.encode() for text in lowercased]
        joined_bytes = b" ".join([*encoded, b""]).translate(_WHITESPACE_TO_SPACE)
        in_word = np.frombuffer(joined_bytes, np.uint8) != _SPACE
        split_points = _find_delimiter_ends(
            [delimiter.encode() for delimiter in delimiters if delimiter in joined],
            joined_bytes,
        )
        starts, ends = _find_word_bounds(in_word, split_points)
        self.bounds = np.searchsorted(
            starts, counts_to_offsets([len(text) + 1 for text in encoded])
        )

        wide_gaps = np.flatnonzero(starts[1:] - ends[:-1] > 1)
        retained_ranges = zip(
            [0, *starts[wide_gaps + 1].tolist()],
            [*(ends[wide_gaps] + 1).tolist(), len(joined_bytes)],
        )
        self.buffer = b"".join(
            [joined_bytes[start:end] for start, end in retained_ranges]
        )
        removed_bytes = counts_to_offsets(starts[wide_gaps + 1] - ends[wide_gaps] - 1)
        shifts = np.repeat(
            removed_bytes, np.diff(wide_gaps + 1, prepend=0, append=len(starts))
        )
        self.starts = starts - shifts
        self.ends = ends - shifts

    def digests(
        self, start_words: np.ndarray, end_words: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 128-bit digest of each word range [start, end), as a row of two uint64 values."""
        byte_ranges = zip(
            self.starts[start_words].tolist(), self.ends[end_words - 1].tolist()
        )
        slices = [self.buffer[start:end] for start, end in byte_ranges]
        digests = b"".join(map(xxhash.xxh3_128_digest, slices, repeat(seed)))
        return np.frombuffer(digests, "<u8").reshape(-1, 2)
