"""Entity resolution for referee names.

Referees have no ID, and the same person appears with and without accents and middle names. The
name key alone cannot match all variants, and guessing would merge different people, so this
module only suggests matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    left,
    lit,
    min_by,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from touchline.functions.columns import not_null, sums
from touchline.functions.numbers import null_to_zero, safe_divide, total
from touchline.functions.text import is_mojibake, name_key, restore_encoding
from touchline.operators.joins import join_lookup
from touchline.operators.reshape import evaluate_once
from touchline.sources.scratch import materialize

_SPACE_OR_PARENTHETICAL = r"(?:[\s\p{Z}]|\([^()]*+\))++"
# Two or more words followed by a comma or semicolon, e.g. before a list of assistants.
_NAME_THEN_NOTE = r"(?s)\A([^ ,;]++ [^,;]++)[,;].*"
# A family name, a comma and one or two given names.
_INVERTED_NAME = r"\A([^,;]++), ?(\p{Lu}[^ ,;]*+(?: \p{Lu}[^ ,;]*+)?)\z"


def resolve_identities(matches: DataFrame) -> DataFrame:
    """Return one row per distinct referee entry, mapped to its most likely identity.

    Entries with the same name key are grouped, and 'Family, Given' is normalized to 'Given Family'.
    An abbreviated name is merged with a full name if it matches exactly one. Two full names are
    never merged, so a common abbreviation cannot transitively link different people.

    ``referee_key`` identifies the group, and ``display_name`` is its most frequent spelling.
    ``evidence`` is the first that applies: 'ambiguous' if the name matches several full names
    (counted in ``candidates``) and is left unmerged, 'note_cut' if trailing text was stripped,
    'short_form', or else 'name_key'. All but the last are flagged as ``needs_review``.
    """
    entries = materialize(_parse_referee_entries(matches))
    candidate_count = null_to_zero("candidates")
    evidence = (
        when(candidate_count > 1, "ambiguous")
        .when(col("is_cut"), "note_cut")
        .when(candidate_count == 1, "short_form")
    )
    resolved = join_lookup(
        entries, _match_abbreviated_names(entries), ["name_key"]
    ).withColumns(
        {
            "referee_key": when(candidate_count == 1, col("full_key")).otherwise(
                col("name_key")
            ),
            "evidence": evidence.otherwise("name_key"),
            "candidates": candidate_count,
        }
    )
    group_stats = resolved.groupBy("referee_key").agg(
        min_by("name", struct(-col("matches"), "name")).alias("display_name"),
        count("*").alias("group_spellings"),
        F.sum("matches").alias("group_matches"),
    )
    return join_lookup(resolved, group_stats, ["referee_key"], "inner").select(
        "referee",
        "referee_key",
        "display_name",
        "evidence",
        "candidates",
        (col("evidence") != "name_key").alias("needs_review"),
        "matches",
        "group_spellings",
        "group_matches",
    )


def _parse_referee_entries(matches: DataFrame) -> DataFrame:
    """Extract the referee's name from each distinct entry, stripping any trailing notes."""
    entry = col("referee")
    decoded = coalesce(when(is_mojibake(entry), restore_encoding(entry)), entry)
    cleaned = trim(regexp_replace(decoded, _SPACE_OR_PARENTHETICAL, " "))
    reordered = trim(regexp_replace(cleaned, _INVERTED_NAME, "$2 $1"))
    match_counts = matches.groupBy("referee").agg(count("*").alias("matches"))
    parsed = (
        evaluate_once(match_counts, upright=reordered)
        .withColumn("name", trim(regexp_replace("upright", _NAME_THEN_NOTE, "$1")))
        .withColumn("undotted", regexp_replace("name", r"\. ?", " "))
    )
    has_note = col("name") != col("upright")
    with_keys = evaluate_once(parsed, name_key=name_key("undotted"), is_cut=has_note)
    return with_keys.filter(col("name_key") != "").drop("upright", "undotted")


def _match_abbreviated_names(entries: DataFrame) -> DataFrame:
    """Return the number of full names matching each abbreviation, and the first in sort order.

    Abbreviations are generated from each name to avoid pairwise comparison. A name counts as full
    if it is not an abbreviation of another.
    """
    names = entries.select(col("name_key").alias("full_key")).distinct()
    tokenized = evaluate_once(names, words=split("full_key", " "))
    variants = tokenized.select(
        "full_key", explode(_generate_abbreviations(col("words"))).alias("name_key")
    )
    variants = variants.filter("name_key != full_key")
    abbreviated_keys = variants.select(col("name_key").alias("full_key")).distinct()
    return (
        variants.join(abbreviated_keys, "full_key", "left_anti")
        .groupBy("name_key")
        .agg(count("*").alias("candidates"), F.min("full_key").alias("full_key"))
    )


def _generate_abbreviations(words: Column) -> Column:
    """Combine a name's first word or its initial with each later word as the family name.

    The optional middle name is the second word or the word before the family name, in full or as
    an initial. The family name need not be the last word, as many names end in a second surname.
    """

    def word_and_initial(word: Column) -> list[Column]:
        return [word, left(word, lit(1))]

    def build_variants(surname: Column, index: Column) -> Column:
        middle_words = [when(index > 1, get(words, pos)) for pos in (lit(1), index - 1)]
        middle_forms = [
            lit(None),
            *(form for word in middle_words for form in word_and_initial(word)),
        ]
        variants = [
            concat_ws(" ", a, b, surname)
            for a in word_and_initial(words[0])
            for b in middle_forms
        ]
        return when(index > 0, array(variants)).otherwise(array())

    return array_distinct(flatten(transform(words, build_variants)))


def cards_by_referee(matches: DataFrame, team_matches: DataFrame) -> DataFrame:
    """Aggregate match and card counts by suggested referee identity.

    Cards are counted only in matches where both teams report them, so missing statistics do not
    lower the rate. Duplicate statistics are deduplicated by taking the highest count.
    """
    card_columns = ("yellow_c", "red_c")
    cards_per_entry = (
        team_matches.filter(not_null(*card_columns))
        .groupBy("match_no", "referee", "is_home")
        .agg(*[F.max(name).alias(name) for name in card_columns])
        .groupBy("match_no", "referee")
        .agg(count("*").alias("sides"), *sums(*card_columns))
        .filter(col("sides") == 2)
        .groupBy("referee")
        .agg(count("*").alias("reported"), *sums(*card_columns))
    )
    total_cards = col("yellow_cards") + col("red_cards")
    return (
        resolve_identities(matches)
        .join(cards_per_entry, "referee", "left")
        .groupBy("referee_key", "display_name")
        .agg(
            bool_or("needs_review").alias("needs_review"),
            F.sum("matches").alias("matches"),
            total("reported").alias("matches_with_cards_reported"),
            total("yellow_c").alias("yellow_cards"),
            total("red_c").alias("red_cards"),
        )
        .withColumn(
            "cards_per_match", safe_divide(total_cards, "matches_with_cards_reported")
        )
    )
