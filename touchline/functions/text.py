"""Column expressions for normalizing names and other manually entered text."""

import unicodedata
from itertools import chain

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    encode,
    expr,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substr,
    transform,
    try_validate_utf8,
    upper,
    when,
)

# ASCII replacements for letters with no Unicode decomposition. Ligatures are replaced after
# uppercasing, which has already converted a lowercase sharp s to SS.
_SINGLE_CHAR_REPLACEMENTS = {
    "Ø": "O",
    "ø": "o",
    "Ł": "L",
    "ł": "l",
    "Đ": "D",
    "đ": "d",
    "ı": "i",
}
_LIGATURE_REPLACEMENTS = {"ẞ": "SS", "Æ": "AE", "Œ": "OE"}

# The Latin-1 and Latin Extended blocks, and the angstrom sign.
_LATIN_CODE_POINTS = (
    range(0x00C0, 0x0250),
    range(0x1E00, 0x1F00),
    range(0x212B, 0x212C),
)
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_transliteration_map() -> dict[str, str]:
    mapping = dict(_SINGLE_CHAR_REPLACEMENTS)
    for letter in map(chr, chain(*_LATIN_CODE_POINTS)):
        base, *accents = unicodedata.normalize("NFD", letter)
        if accents:
            mapping[letter] = _SINGLE_CHAR_REPLACEMENTS.get(base, base)
    return mapping


_TRANSLITERATION_MAP = _build_transliteration_map()


def _name_key_sql(column: str) -> str:
    # translate() deletes characters that have no replacement, which strips the combining marks.
    source_chars = "".join(_TRANSLITERATION_MAP) + _COMBINING_MARKS
    target_chars = "".join(_TRANSLITERATION_MAP.values())
    normalized = f"upper(trim(translate({column}, '{source_chars}', '{target_chars}')))"
    for ligature, replacement in _LIGATURE_REPLACEMENTS.items():
        normalized = f"replace({normalized}, '{ligature}', '{replacement}')"
    is_ascii = f"length({column}) = octet_length({column})"
    return f"coalesce(if({is_ascii}, upper(trim({column})), {normalized}), '')"


def name_key(column: str) -> Column:
    """Build a join key from a name: strip accents, trim and uppercase. Null becomes ''.

    No further normalization is applied. Similar names often belong to different people, and merging
    them would break the one-to-many relationship between the player dimension and its facts.
    """
    return expr(_name_key_sql(f"`{column}`"))


def nullable_name_key(column: str) -> Column:
    """Build a ``name_key`` for an optional foreign key, with null instead of '' if missing."""
    return empty_to_null(name_key(column))


def register_name_key(spark: SparkSession) -> None:
    """Register ``name_key(text)`` as a temporary SQL function in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION name_key(name STRING) RETURNS STRING "
        f"RETURN {_name_key_sql('name')}"
    )


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return nullif(text, lit(""))


def title_case(text: Column) -> Column:
    """Uppercase the first character of each alphanumeric sequence and lowercase the rest.

    Unlike ``initcap``, this treats punctuation as a word boundary: 'free-kick' becomes 'Free-Kick'.
    """
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), 0)

    def capitalize(token: Column) -> Column:
        return concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))

    return array_join(transform(tokens, capitalize), "")


def is_mojibake(text: Column) -> Column:
    """Check whether the text contains a two-byte UTF-8 Latin letter misdecoded as Latin-1."""
    return text.rlike(r"[\xC2-\xC5][\x80-\xBF]")


def restore_encoding(text: Column) -> Column:
    """Repair UTF-8 text misdecoded once as Latin-1. Return null if that cannot be its origin."""
    is_latin_1 = ~text.rlike(r"[^\x00-\xFF]")
    return when(
        is_latin_1, try_validate_utf8(encode(text, "ISO-8859-1").cast("string"))
    )
