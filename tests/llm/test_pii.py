"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

from tests.llm.corpus import create_documents_df, read_table_rows, write_corpus
from tests.support import assert_same_rows, get_physical_plan
from touchline.llm import queries
from touchline.llm.pii import detect_pii


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(d << i % 2, 10))
            for i, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_basic_pii_matches_reference(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir):
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            for text in [row["text"] or ""]
            for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        ]
        digest = hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()
        expected.append((row["doc_id"], *map(len, spans), digest))
    result_df = queries.personal_data(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert_same_rows(result_df.drop("spans", "max_score"), expected)


def detect_spans(spark, texts):
    rows = detect_pii(create_documents_df(spark, texts)).orderBy("doc_id").collect()
    return [
        [(s.kind, texts[doc_id][s.start : s.end], s.score) for s in spans]
        for doc_id, spans in rows
    ]


def test_basic_pii_matches_reference_on_corpus(spark, corpus_dir):
    assert_basic_pii_matches_reference(spark, corpus_dir)


def test_basic_pii_matches_reference_on_concatenated_fragments(spark, tmp_path):
    fragments = [
        *"@.-+ (0_a😀\n",
        "1.2",
        ".255",
        ".256",
        "00007",
        "a@b.c",
        "4111 1111",
        "11111111",
    ]
    fragments += ["4111111111111111", "+1 (555) 010", "9.9.9.9"]
    rng = Random(5)
    rows = [(n, "".join(rng.choices(fragments, k=30)), None) for n in range(2000)]
    assert_basic_pii_matches_reference(spark, write_corpus(tmp_path, rows))


def test_detection_uses_checksums_and_context_words(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        "😀 bank: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "bank: DE88370400440532013000": [],
        "part 123-45-6789": [],
        "My SSN is 123-45-6789": [("ssn", "123-45-6789", 0.65)],
        "SSN 000-45-6789": [],
        "SSN" + " far" * 20 + " 123-45-6789": [],
        "378282246310005": [],
        "3782 822463 10005 (Amex)": [("shortcard", "3782 822463 10005", 0.7)],
        "card 378282246310006": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "host 1.2.3.4": [("ip", "1.2.3.4", 0.95)],
    }
    assert detect_spans(spark, list(cases)) == list(cases.values())


def test_long_inputs_and_many_matches_do_not_hang_or_overflow(spark):
    texts = [
        "a" * 10**6,
        "1" * 10**6,
        "1 " * 10**5,
        "a@b" + ".c" * 10**5,
        "a@b.c " * 20_000,
    ]
    assert [len(spans) for spans in detect_spans(spark, texts)] == [0, 0, 0, 1, 20_000]
