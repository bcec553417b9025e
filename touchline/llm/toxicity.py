"""Detect toxic spans and score documents with a word-level conditional random field (CRF).

The CRF is trained on word tags, which come from annotated spans when available. With only
document-level labels, words are tagged as toxic if they are specific to toxic documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from touchline.llm.arrays import (
    TextBuffer,
    to_list_array,
    byte_class,
    map_texts,
    iter_text_slices,
    is_run_start,
)
from touchline.llm.crf import ChainModel, fit_chain
from touchline.llm.training import TrainingSample

_WORD_BYTE_CLASS = byte_class(lambda byte: byte.isalnum() or not byte.isascii())
_OTHER_SEPARATORS = r"[^\pL\pM\pN\x00-\x7F]"
_STEM_BYTES = 4, 5, 6, 7
_SUFFIX_BYTES = 4

# Expected fraction of a toxic word's occurrences that appear in clean texts.
_NEUTRAL_USAGE_RATE = 0.05
_MIN_SPAN_SCORE = 0.05

_PREDICTION_SCHEMA = (
    "struct<score: double, spans: array<struct<start: int, end: int, score: double>>>"
)


class Words:
    """Non-null texts tokenized into lowercase runs of letters and digits."""

    def __init__(self, part: pa.Array) -> None:
        # Both steps map code points one-to-one, so offsets remain valid for the original text.
        self.texts = TextBuffer(
            pc.replace_substring_regex(pc.utf8_lower(part), _OTHER_SEPARATORS, " ")
        )
        self.starts, self.ends, self.bounds = self.texts.runs(_WORD_BYTE_CLASS)
        self.owners = np.repeat(np.arange(len(part)), np.diff(self.bounds))
        self.opens = np.diff(self.owners, prepend=-1) > 0

    def forms(self) -> Iterator[np.ndarray]:
        """Yield per-word feature arrays: the hash, each stem (prefix), then the suffix."""
        lengths = self.ends - self.starts
        yield self.texts.hashes(self.starts, self.ends)
        for stem_length in _STEM_BYTES:
            yield self.texts.leading_bytes(
                self.starts, np.minimum(lengths, stem_length)
            )
        suffix_lengths = np.minimum(lengths, _SUFFIX_BYTES)
        yield self.texts.leading_bytes(self.ends - suffix_lengths, suffix_lengths)

    def offsets(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each word span within its text, in code points."""
        byte_offsets = [
            self.texts.bounds[self.owners[first_words]],
            self.starts[first_words],
            self.ends[last_words],
        ]
        text_start, start, end = self.texts.code_points_before(np.stack(byte_offsets))
        return start - text_start, end - text_start


class _EncodedWords:
    """Compact training texts: a vocabulary ID per word, plus the forms of each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        hashes, counts, batch_forms = [], [], []
        for words in map(Words, [texts[:0], *iter_text_slices(texts)]):
            forms = list(words.forms())
            hashes.append(forms[0])
            counts.append(np.diff(words.bounds))
            batch_forms.append(np.stack(forms)[:, _is_first_occurrence(forms[0])])
        batch_forms = np.hstack(batch_forms)
        self.forms = batch_forms[:, _is_first_occurrence(batch_forms[0])]
        vocabulary = pd.Index(self.forms[0])
        self.numbers = np.concatenate(
            [vocabulary.get_indexer(h).astype(np.int32) for h in hashes]
        )
        self.owners = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.concatenate(counts)
        )


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF tagger. Detects nothing if trained without toxic examples."""

    model: ChainModel

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        sample: TrainingSample = TrainingSample(),
    ) -> "ToxicityTagger":
        """Fit on a bounded ``sample``. ``labels_df`` is (doc_id, 1 for toxic or 0 for clean)."""
        texts, is_toxic = sample.draw(documents_df, labels_df)
        words = _EncodedWords(texts)
        return cls(_fit_model(words, _find_toxic_words(words, is_toxic)))

    @classmethod
    def fit_spans(
        cls, texts: Sequence[str], spans: Sequence[Sequence[tuple[int, int]]]
    ) -> "ToxicityTagger":
        """Fit on texts annotated with the (start, end) offsets of their toxic spans."""
        text_array = pa.array(texts, pa.string()).fill_null("")
        words = Words(text_array)
        word_indices = np.arange(len(words.owners))
        (starts, ends), tags = words.offsets(word_indices, word_indices), np.zeros(
            len(word_indices), bool
        )
        for lo, hi, text_spans in zip(
            words.bounds[:-1], words.bounds[1:], spans, strict=True
        ):
            for start, end in text_spans:
                tags[lo:hi] |= (starts[lo:hi] < end) & (ends[lo:hi] > start)
        return cls(_fit_model(_EncodedWords(text_array), tags))

    def tag(self, text: Column | str) -> Column:
        """Return a struct of the toxicity ``score`` and toxic ``spans``, based only on the text.

        A span is a run of words that each have a toxic probability above 0.5, as (start, end, score)
        in code points with an exclusive end. A text without words scores 0 and has no spans.
        """
        return map_texts(
            text, partial(_predict_toxicity, self.model), _PREDICTION_SCHEMA
        )


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first occurrence of each distinct value."""
    order = np.argsort(values, kind="stable")
    is_first = np.zeros(len(values), bool)
    is_first[order] = is_run_start(values[order])
    return is_first


def _extract_features(
    forms: Iterator[np.ndarray], is_text_start: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each word's forms, followed by the hashes of the previous and next words."""
    yield (word_hashes := next(forms))
    yield from forms
    yield np.roll(word_hashes, 1) * ~is_text_start
    yield np.roll(word_hashes * ~is_text_start, -1)


def _find_toxic_words(words: _EncodedWords, is_toxic: np.ndarray) -> np.ndarray:
    """Tag words in toxic texts if the word or a stem is significantly specific to toxic texts.

    A word is counted at most once per text and once per trigram context, so duplicates of one
    toxic text do not cause all of its words to be tagged.
    """
    word_ids = words.numbers
    in_toxic_text = is_toxic[words.owners]
    vocab_size = np.int64(words.forms.shape[1])
    is_first = _is_first_occurrence(
        (np.roll(word_ids, 1) * vocab_size + word_ids) * vocab_size
        + np.roll(word_ids, -1)
    )
    is_first &= _is_first_occurrence(words.owners * vocab_size + word_ids)
    word_counts = [
        np.bincount(word_ids[mask], minlength=vocab_size)
        for mask in (is_first & in_toxic_text, is_first)
    ]
    is_indicator = np.zeros(vocab_size, bool)
    for values in words.forms[:-1]:
        form_ids = pd.factorize(values)[0]
        is_indicator |= _is_toxic_indicator(
            *(np.bincount(form_ids, counts) for counts in word_counts)
        )[form_ids]
    return is_indicator[word_ids] & in_toxic_text


def _is_toxic_indicator(
    toxic_counts: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    """Test the likelihood ratio of toxic to neutral usage, correcting for multiple comparisons."""
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    toxic_evidence = toxic_counts * np.log((1 - _NEUTRAL_USAGE_RATE) / base_rate)
    neutral_evidence = (total_counts - toxic_counts) * np.log(
        (1 - base_rate) / _NEUTRAL_USAGE_RATE
    )
    num_comparisons = len(total_counts) - np.searchsorted(
        np.sort(total_counts), total_counts
    )
    return toxic_evidence - neutral_evidence > np.log(num_comparisons)


def _fit_model(words: _EncodedWords, tags: np.ndarray) -> ChainModel:
    """Fit the CRF. Only feature values seen on toxic words get their own weights."""
    vocabularies = []
    feature_ids = []
    is_text_start = is_run_start(words.owners)
    for values in _extract_features(
        (form[words.numbers] for form in words.forms), is_text_start
    ):
        vocabularies.append(pd.Index(np.unique(values[tags])))
        feature_ids.append(
            vocabularies[-1]
            .get_indexer(values)
            .astype(np.min_scalar_type(~len(vocabularies[-1])))
        )
    return fit_chain(vocabularies, feature_ids, tags, is_text_start)


def _predict_toxicity(model: ChainModel, part: pa.Array) -> pa.StructArray:
    words = Words(part)
    marginals = model.marginals(
        _extract_features(words.forms(), words.opens), words.opens
    )
    # The score is the probability that any word is toxic. Damp small marginals so they do not
    # accumulate over thousands of harmless words and flag a text for its length alone.
    damped_marginals = (
        marginals**2 * (1 + _MIN_SPAN_SCORE) / (marginals + _MIN_SPAN_SCORE)
    ).clip(max=1 - 1e-12)
    log_prob_clean = np.bincount(words.owners, np.log1p(-damped_marginals), len(part))

    is_toxic = marginals > 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~words.opens
    first_words = np.flatnonzero(is_toxic & ~continues_span)
    last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    start, end = (
        offsets.astype(np.int32) for offsets in words.offsets(first_words, last_words)
    )
    span_scores = np.maximum.reduceat(marginals, first_words)
    spans = pa.StructArray.from_arrays(
        [start, end, span_scores], ["start", "end", "score"]
    )
    spans_per_text = to_list_array(spans, np.searchsorted(first_words, words.bounds))
    return pa.StructArray.from_arrays(
        [np.abs(np.expm1(log_prob_clean)), spans_per_text], ["score", "spans"]
    )
