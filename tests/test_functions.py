"""Tests for column expressions on hand-written values. All names and mojibake are synthetic."""

import csv
import io
import re
import unicodedata
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit, transform
from pyspark.sql.types import DateType, DecimalType, IntegerType

from tests.support import create_df
from touchline.functions import text
from touchline.functions.bands import Bands
from touchline.functions.csv_fields import extract_field, parse_field, split_line
from touchline.functions.numbers import safe_divide, rounded_ratio
from touchline.model.terms import MINUTE_BANDS, POSSESSION_BANDS


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


NAME_KEYS = {
    "Inés Muñiz": "INES MUNIZ",
    "Ines Muniz": "INES MUNIZ",
    "  inés muñiz ": "INES MUNIZ",
    unicodedata.normalize("NFD", "Inés Muñiz"): "INES MUNIZ",
    "Søren Øby": "SOREN OBY",
    "Łał Đađ Yıldız İnan": "LAL DAD YILDIZ INAN",
    "Straße STRAẞE Æræ Œœ ǽ ǿ": "STRASSE STRASSE AERAE OEOE AE O",
    "Nguyễn Đặng": "NGUYEN DANG",
    "Андрей Þór": "АНДРЕЙ ÞOR",
    "d'Arco  Jr.\t": "D'ARCO  JR.\t",
    "Tavo\N{NO-BREAK SPACE}": "TAVO\N{NO-BREAK SPACE}",
    "Tavo \N{COMBINING ACUTE ACCENT}": "TAVO",
    "Tavo Reis": "TAVO REIS",
    "   ": "",
    None: "",
}


def test_name_key_normalizes_only_accents_case_and_outer_spaces(spark):
    assert evaluate_expression(spark, text.name_key("value"), NAME_KEYS) == NAME_KEYS


def test_name_key_matches_unicode_decomposition_for_accented_latin_letters(spark):
    letters = [chr(code) for code in range(0x80, 0x2200)]
    decomposed = {letter: unicodedata.normalize("NFD", letter) for letter in letters}
    expected = {
        k: v[0].upper() for k, v in decomposed.items() if re.fullmatch("[A-Za-z].+", v)
    }
    assert len(expected) > 450
    assert evaluate_expression(spark, text.name_key("value"), expected) == expected


def test_name_key_is_idempotent(spark):
    keys = set(NAME_KEYS.values())
    assert evaluate_expression(spark, text.name_key("value"), keys) == {
        key: key for key in keys
    }


def test_nullable_name_key_returns_null_for_empty_keys(spark):
    expected = {name: key or None for name, key in NAME_KEYS.items()}
    assert (
        evaluate_expression(spark, text.nullable_name_key("value"), NAME_KEYS)
        == expected
    )


def test_name_key_is_available_in_sql(spark):
    text.register_name_key(spark)
    assert evaluate_expression(spark, expr("name_key(value)"), NAME_KEYS) == NAME_KEYS


def test_title_case_capitalizes_after_punctuation(spark):
    expected = {
        "own goal": "Own Goal",
        "FREE-KICK": "Free-Kick",
        " o'é  2ND_try ": " O'É  2nd_Try ",
        "": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, text.title_case(col("value")), expected) == expected
    )


def test_detects_mojibake_and_repairs_one_encoding_layer(spark):
    def to_mojibake(name):
        return name.encode().decode("latin-1")

    expected = {
        to_mojibake("Muñiz Łoś"): "Muñiz Łoś",
        to_mojibake(to_mojibake("Muñiz")): to_mojibake("Muñiz"),
        to_mojibake("Muñiz") + "é": None,
        to_mojibake("Muñiz") + "Ł": None,
    }
    flags = evaluate_expression(
        spark, text.is_mojibake(col("value")), [*expected, "Muñiz", "Åse", "JOÃO"]
    )
    assert {name for name, is_mojibake in flags.items() if is_mojibake} == set(expected)
    assert (
        evaluate_expression(spark, text.restore_encoding(col("value")), expected)
        == expected
    )


def test_band_upper_bounds_are_inclusive(spark):
    minutes = {0: "1-15", 15: "1-15", 16: "16-30", 90: "76-90", 91: "90+", None: "90+"}
    shares = {39: "<40", 40: "40-46", 60: "54-60", 61: ">60"}
    assert (
        evaluate_expression(spark, MINUTE_BANDS.label(col("value")), minutes, "int")
        == minutes
    )
    assert (
        evaluate_expression(spark, POSSESSION_BANDS.label(col("value")), shares, "int")
        == shares
    )


@pytest.mark.parametrize(
    "edges, labels", [((), "a"), ((2, 1), "abc"), ((1,), "abc"), ((1,), "aa")]
)
def test_bands_reject_invalid_edges_and_labels(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, tuple(labels))


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    expected = {
        201: Decimal("1.01"),
        -201: Decimal("-1.01"),
        10**17 + 1: Decimal(10**17 + 2) / 200,
    }
    assert (
        evaluate_expression(
            spark, rounded_ratio("value", lit(200), 2), expected, "bigint"
        )
        == expected
    )


def test_ratios_are_null_for_zero_or_null_denominator(spark):
    for quotient in (safe_divide(lit(1), "value"), rounded_ratio(lit(1), "value", 2)):
        assert evaluate_expression(spark, quotient, [0, None], "int") == {
            0: None,
            None: None,
        }


def test_split_line_matches_csv_reader_on_all_short_lines(spark):
    def expected_fields(line):
        if not re.fullmatch(r'(?:(?:"(?:[^"]|"")*"|[^",]*),)+', line + ","):
            return None
        return [
            field or None for field in next(csv.reader(io.StringIO(line + ",")))[:-1]
        ]

    lines = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    fields = split_line(col("value"))
    field_values = transform(fields, lambda _, index: extract_field(fields, index))
    assert evaluate_expression(spark, field_values, lines) == {
        line: expected_fields(line) for line in lines
    }


def test_long_quoted_field_is_preserved(spark):
    note = 'said "no", then\n' * 20_000
    line = '1,"' + note.replace('"', '""') + '",2'
    assert evaluate_expression(
        spark, extract_field(split_line(col("value")), 1), [line]
    ) == {line: note}


def test_numbers_are_parsed_strictly(spark):
    invalid_numbers = [
        "45+2",
        "58%",
        "n/a",
        " ",
        "1e2",
        "5.",
        ".5",
        "1,16",
        "3\t",
        "3\n",
        "٣",
    ]
    null_cases = dict.fromkeys(invalid_numbers)
    integers = {" +7 ": 7, "-007": -7, "7.0": None, "2147483648": None} | null_cases
    decimals = {
        " 1.005 ": Decimal("1.01"),
        "-2": Decimal(-2),
        "999.995": None,
    } | null_cases
    decimals["0" * 50 + "1." + "4" * 50] = Decimal("1.44")
    assert (
        evaluate_expression(spark, parse_field(col("value"), IntegerType()), integers)
        == integers
    )
    assert (
        evaluate_expression(
            spark, parse_field(col("value"), DecimalType(5, 2)), decimals
        )
        == decimals
    )
    with pytest.raises(TypeError):
        parse_field(col("value"), DateType())
