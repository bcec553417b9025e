"""Detect personally identifiable information (PII) using only Spark SQL functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
surrounding context words raise or lower each span's score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    concat_ws,
    conv,
    exists,
    forall,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    substr,
    transform,
    translate,
    when,
)

from touchline.llm.expressions import evaluate_once, null_to_empty, cumulative_sums
from touchline.operators.reshape import make_struct

_CONTEXT_CHARACTERS = 40
_CONTEXT_BONUS = 30
_CONTEXT_PENALTY = 15

# Context words suggesting that a number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "version",
    "invoice",
    "order",
    "serial",
    "isbn",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``confidence`` is a valid match's base score, in percent."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    confidence: int
    context_words: Sequence[str]


def passes_luhn(number: Column) -> Column:
    """Check whether a string's digits pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = transform(
        regexp_extract_all(reverse(number), lit("[0-9]"), 0), weight_digit
    )
    return aggregate(digits, lit(0), lambda acc, digit: (acc + digit) % 10) == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _has_digit_count_between(match: Column, min_digits: int, max_digits: int) -> Column:
    return length(regexp_replace(match, "[^0-9]", "")).between(min_digits, max_digits)


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


# Possessive quantifiers and the lookbehinds that prevent starting mid-run do not change the matches.
# They keep matching linear, with constant stack depth, on a megabyte of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        80,
        ("email", "e-mail", "mail", "mailto", "contact"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        65,
        ("ip", "ipv4", "host", "client", "address"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: _has_digit_count_between(match, 16, 19) & passes_luhn(match),
        70,
        ("card", "credit", "debit", "visa", "mastercard", "expires"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: _has_digit_count_between(match, 8, 15),
        65,
        ("phone", "telephone", "tel", "mobile", "call", "fax"),
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        80,
        ("iban", "account", "bank", "transfer"),
    ),
    # The last two are prone to false positives, so they need context words to reach a score of 0.5.
    Recognizer(
        "shortcard",
        r"3(?<![0-9]3)(?<![0-9][\x20-]3)(?:[\x20-]?[0-9])++",
        lambda match: _has_digit_count_between(match, 14, 15) & passes_luhn(match),
        40,
        ("card", "credit", "amex", "express", "diners"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        35,
        ("ssn", "social security", "taxpayer"),
    ),
)


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, a possibly empty array of (kind, start, end, score).

    Offsets are zero-based code points, end exclusive. Spans are ordered by recognizer, then by
    start. Spans of the same kind never overlap, and substrings of a match that fails validation
    are not retried. Context alone never lowers a built-in email, ip, card, phone or iban match
    below the default ``min_score``.
    """
    spans = concat(
        *(_find_spans(null_to_empty("text"), recognizer) for recognizer in recognizers)
    )
    filtered_spans = F.filter(spans, lambda span: span["score"] >= min_score)
    return documents.select("doc_id", filtered_spans.alias("spans"))


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the scored spans of a recognizer's valid matches.

    Spark does not report match positions, so offsets are cumulative sums of match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - length(matches[i])
            score = _score_match(gaps[i], gaps[i + 1], recognizer)
            span = make_struct(kind=recognizer.kind, start=start, end=end, score=score)
            return when(recognizer.is_valid(matches[i]), span)

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return array_compact(transform(cumulative_sums(segment_lengths), build_span))

    def get_valid_spans(matches: Column) -> Column:
        spans = evaluate_once(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(exists(matches, recognizer.is_valid), spans).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), get_valid_spans
    )


def _score_match(
    text_before: Column, text_after: Column, recognizer: Recognizer
) -> Column:
    context_length = lit(_CONTEXT_CHARACTERS)
    context = concat_ws(
        " ", right(text_before, context_length), left(text_after, context_length)
    )

    def contains_any(words: Sequence[str]) -> Column:
        quoted = "|".join(rf"\Q{word}\E" for word in words)
        return context.rlike(rf"(?iu)\b(?:{quoted or '(?!)'})\b").cast("int")

    score_percent = (
        recognizer.confidence
        + _CONTEXT_BONUS * contains_any(recognizer.context_words)
        - _CONTEXT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return least(score_percent, lit(100)) / 100
