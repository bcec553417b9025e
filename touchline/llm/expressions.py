"""Column expressions for text and arrays that run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    zeroifnull,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words produced by ``split_words``."""
    return size(split_words(text)).cast("bigint")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    return regexp_replace(
        null_to_empty(text), rf"[{_WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced inside a higher-order function for every array
    element, which would make a pass over a text's words quadratic.
    """
    return transform(array(value), lambda x: func(x))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array in log2(n) passes, doubling the stride."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            sums, lambda total, i: total + zeroifnull(get(sums, i - stride))
        )

    def get_levels(values: Column) -> Column:
        return sequence(lit(0), log2(size(values)).cast("int"))

    return evaluate_once(
        numbers, lambda values: aggregate(get_levels(values), values, scan_step)
    )
