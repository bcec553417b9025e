"""Classify text quality using document-level statistics that suit any space-delimited language."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from touchline.llm.additive_model import AdditiveModel
from touchline.llm.arrays import (
    TextBuffer,
    byte_class,
    map_texts,
    hash_shingles,
    iter_text_slices,
    is_run_start,
)
from touchline.llm.training import TrainingSample

_PUNCTUATION = b".,;:?'\"()-"
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"

_BYTE_RATIO_CLASSES = {
    "upper_case": byte_class(bytes.isupper),
    "digits": byte_class(bytes.isdigit),
    "punctuation": byte_class(_PUNCTUATION.__contains__),
    "symbols": byte_class(_SYMBOLS.__contains__),
}
_LETTERS = byte_class(lambda byte: byte.isalpha() or not byte.isascii())
_SENTENCE_ENDS = byte_class(b'.!?"'.__contains__)
_LINE_BYTES = byte_class(lambda byte: byte not in b"\r\n")


def compute_text_statistics(part: pa.Array) -> dict[str, np.ndarray]:
    """Compute features for a batch of non-null texts. Ratios with a zero denominator are 0."""
    texts = TextBuffer(part)
    words = texts.runs()
    lines = texts.runs(_LINE_BYTES)
    lengths = words.ends - words.starts
    hashes = texts.hashes(words.starts, words.ends)
    repeats_previous = ~is_run_start(hashes)
    repeats_previous[words.bounds[words.bounds < len(hashes)]] = False
    return {
        "log_words": np.log1p(np.diff(words.bounds)),
        "log_word_length": np.log1p(_group_means(lengths, words.bounds)),
        "log_line_length": np.log1p(
            _group_means(lines.ends - lines.starts, lines.bounds)
        ),
        **{
            name: _group_means(texts.mask(char_class), texts.bounds)
            for name, char_class in _BYTE_RATIO_CLASSES.items()
        },
        "short_words": _group_means(lengths <= 3, words.bounds),
        "long_words": _group_means(lengths > 20, words.bounds),
        "lettered_words": _group_means(
            texts.mask(_LETTERS)[words.starts], words.bounds
        ),
        "finished_lines": _group_means(
            texts.mask(_SENTENCE_ENDS)[lines.ends - 1], lines.bounds
        ),
        "echoed_words": _group_means(repeats_previous, words.bounds),
        "repeated_words": _duplicate_ratio(hashes, words.bounds),
        "repeated_trigrams": _duplicate_ratio(*hash_shingles(hashes, words.bounds, 3)),
        "repeated_lines": _duplicate_ratio(
            texts.hashes(lines.starts, lines.ends), lines.bounds
        ),
    }


@dataclass(frozen=True)
class QualityClassifier:
    """An ``AdditiveModel`` over the ``compute_text_statistics`` features, in the order returned."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample: TrainingSample = TrainingSample(),
    ) -> "QualityClassifier":
        """Train on a bounded ``sample``. ``labels`` holds doc_id and a label (1 = good, 0 = bad)."""
        texts, is_good = sample.draw(documents, labels)
        features = np.vstack(
            [
                _build_feature_matrix(part)
                for part in [texts[:0], *iter_text_slices(texts)]
            ]
        )
        return cls(AdditiveModel.fit(features, is_good))

    def score(self, text: Column | str) -> Column:
        """Predict the probability of good quality from the text alone. Texts with no words score 0."""
        return map_texts(text, partial(_predict_scores, self.model), "double")


def _predict_scores(model: AdditiveModel, part: pa.Array) -> pa.Array:
    features = _build_feature_matrix(part)
    has_words = features[:, 0] > 0
    return pa.array(model.predict(features) * has_words)


def _build_feature_matrix(part: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(part).values()))


def _group_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    means = np.zeros(len(counts))
    is_nonempty = counts > 0
    means[is_nonempty] = (
        np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=np.int64)
        / counts[is_nonempty]
    )
    return means


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    return _group_means(
        ~is_run_start(np.sort(doc_indices << 44 | hashes >> 20)), offsets
    )
