"""Test passage deduplication against a single-pass, document-order reference and explicit cases."""

import re
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_df
from touchline.llm import occurrences, queries
from touchline.llm.passages import remove_repeats
from touchline.llm.rows import ROW_KEY_TYPE
from touchline.llm.words import WordOffsets, NormalizedWords


def run_remove_repeats(spark, texts, *options):
    rows = (
        remove_repeats(create_documents_df(spark, texts), *options)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.text, [tuple(span) for span in row.removed]) for row in rows]


def run_repeated_passages(spark, tmp_path, texts):
    data_dir = write_corpus(
        tmp_path, [(n, text, "web") for n, text in enumerate(texts)]
    )
    rows = queries.repeated_passages(spark, data_dir).orderBy("doc_id").collect()
    return [(row.text, [span.first_doc_id for span in row.removed]) for row in rows]


def reference_remove_repeats(texts, width):
    """Yield each text deduplicated against all previously seen lines, sentences and word windows."""
    seen_lines = set()
    seen_sentences = set()
    seen_windows = set()

    def split_spans(text, delimiter):
        boundaries = {
            0,
            len(text),
            *(match.end() for match in re.finditer(delimiter, text)),
        }
        return set(pairwise(sorted(boundaries)))

    def find_duplicate_offsets(text, spans, seen):
        offsets = set()
        for start, end in sorted(spans):
            words = tuple(text[start:end].lower().split())
            if words and words in seen:
                offsets.update(range(start, end))
            seen.add(words)
        return offsets

    for text in texts:
        starts = [word.start() for word in re.finditer(r"\S+", text)] + [len(text)]
        removed_offsets = find_duplicate_offsets(
            text, zip(starts, starts[width:]), seen_windows
        )
        removed_offsets |= find_duplicate_offsets(
            text,
            split_spans(text, r"\n\s*") | split_spans(text, r"\n\s*\n\s*"),
            seen_lines,
        )
        duplicate_offsets = removed_offsets | find_duplicate_offsets(
            text, split_spans(text, r"\n\s*|[.!?]\s+"), seen_sentences
        )
        for is_duplicate, (*run,) in groupby(
            range(len(text)), duplicate_offsets.__contains__
        ):
            if is_duplicate and len(text[run[0] : run[-1] + 1].split()) >= width:
                removed_offsets.update(run)
        yield "".join(char for i, char in enumerate(text) if i not in removed_offsets)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = sorted(read_table_rows(sample_dir), key=lambda row: row["doc_id"])
    expected = [
        (row["doc_id"], len(row["text"]) - len(remaining_text), remaining_text)
        for row, remaining_text in zip(
            rows, reference_remove_repeats([row["text"] for row in rows], 25)
        )
    ]
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", "removed_chars", "text"), expected)
    assert (
        0
        < sum(removed_chars > 0 for _, removed_chars, _ in expected)
        < len(expected) / 2
    )


def test_removing_reported_spans_reproduces_output_text(spark, corpus_dir):
    def matches_after_removal(row, text):
        for span in reversed(row.removed):
            text = text[: span.start] + text[span.end :]
        return text == row.text

    originals = [
        (row["doc_id"], row["text"] or "") for row in read_table_rows(corpus_dir)
    ]
    for row in queries.repeated_passages(spark, corpus_dir).collect():
        length = len(row.text) + row.removed_chars
        candidates = [
            text
            for doc_id, text in originals
            if (doc_id, len(text)) == (row.doc_id, length)
        ]
        originals.remove(
            (
                row.doc_id,
                next(text for text in candidates if matches_after_removal(row, text)),
            )
        )
    assert not originals


def test_keeps_first_occurrence_of_each_line(spark):
    texts = [
        "Menu\nstory one\nmenu",
        "😀 two\n  MENU \n\nStory   One\nend",
        None,
        "\n\n",
        "end",
    ]
    assert run_remove_repeats(spark, texts) == [
        ("Menu\nstory one\n", [(15, 19, 0)]),
        ("😀 two\n  end", [(8, 27, 0)]),
        ("", []),
        ("\n\n", []),
        ("", [(0, 3, 1)]),
    ]


def test_paragraph_matching_ignores_line_wrapping(spark):
    texts = ["a b\nc\n\nd", "a b\n\na\nb c\r\n\r\ne"]
    assert run_remove_repeats(spark, texts, "paragraph")[1] == (
        "a b\n\ne",
        [(5, 14, 0)],
    )


def test_removes_inline_passages_but_keeps_incidental_repeats(spark):
    first_sentence, *other_sentences = [f"{generate_text(n, 12)}. " for n in range(5)]
    passage = first_sentence + "".join(other_sentences)
    texts = [
        f"Yes. {generate_text(seed, 9)} {passage}{generate_text(seed, 5)}"
        for seed in "ab"
    ] + ["No. Yes. So"]
    results = [text for text, _ in run_remove_repeats(spark, texts, "sentence", 25)]
    assert results == [
        texts[0],
        texts[1].replace("".join(other_sentences), ""),
        texts[2],
    ]


def test_passage_removal_includes_partial_sentences(spark, tmp_path):
    passage = f"{generate_text(1, 22)}. {generate_text(2, 10)}. {generate_text(3, 22)}"
    texts = [f"{marker} before{marker} {passage} after{marker}." for marker in "abc"]
    assert run_repeated_passages(spark, tmp_path, texts) == [
        (texts[0], []),
        ("b beforeb afterb.", [0]),
        ("c beforec afterc.", [0]),
    ]


def test_passage_requires_25_words_but_not_a_full_sentence(spark, tmp_path):
    long_text = generate_text("long", 25)
    short_text = generate_text("short", 24)
    texts = [
        f"a {long_text} b {short_text} c",
        f"😀 {long_text.upper()} e {short_text} f",
    ]
    assert run_repeated_passages(spark, tmp_path, texts) == [
        (texts[0], []),
        (f"😀 e {short_text} f", [0]),
    ]


def test_removes_short_duplicate_lines_and_paragraphs_but_keeps_fragments(
    spark, tmp_path
):
    texts = [
        "Menu\nYes. One\n\na b\nc",
        "Yes. Two\nMENU\nThree\n\na\nb c",
        "Yes.\nFour. Menu",
    ]
    assert run_repeated_passages(spark, tmp_path, texts) == [
        (texts[0], []),
        ("Yes. Two\nThree\n\n", [0, 0]),
        (texts[2], []),
    ]


@pytest.mark.parametrize("width", [1, 7, 25])
def test_overlapping_and_periodic_passages_match_reference(spark, width):
    # Synthetic data: excerpts of one text and short repeated phrases, with irregular whitespace.
    rng = Random(width)
    source_words = f"{generate_text('a', 200)} İ {generate_text('b', 200)}".split()
    texts = [""]
    separators = [" "] * 40 + [". ", "\n", "\n\n", "\t", "\xa0", "  "]
    for _ in range(150):
        words = []
        for start in rng.sample(range(len(source_words)), rng.randint(1, 3)):
            words += source_words[start : start + rng.randint(1, 70)]
            words += source_words[start : start + rng.randint(1, 3)] * rng.choice(
                [0, 0, 30]
            )
        texts.append("".join(word + rng.choice(separators) for word in words))
    results = [
        text for text, _ in run_remove_repeats(spark, texts, "sentence", width, width)
    ]
    assert results == list(reference_remove_repeats(texts, width))


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text_with_id = generate_text("known", 40)
    text_without_id = generate_text("unknown", 40)
    rows = [
        (5, text_with_id),
        (5, text_with_id),
        (None, f"a {text_with_id} b"),
        (None, f"{text_without_id} c {text_without_id}"),
    ]
    result_df = remove_repeats(
        create_df(spark, "doc_id bigint, text string", rows), "sentence", 25, 25
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "text", "get(removed, 0).first_doc_id"),
        [
            (5, text_with_id, None),
            (5, text_with_id, None),
            (None, "a b", 5),
            (None, f"{text_without_id} c ", None),
        ],
    )


def test_batch_word_splitting_matches_per_text_splitting():
    # Synthetic data: unusual whitespace, full-width punctuation and letters that expand when lowercased.
    rng = Random(1)
    texts = [
        "".join(rng.choices("aBΣİ😀.。！ \n\t\x1c\xa0\u3000", k=n % 30))
        for n in range(300)
    ]
    word_offsets = WordOffsets(texts, "。！")
    normalized_words = NormalizedWords(texts, "。！")
    for n, (first, end) in enumerate(pairwise(word_offsets.bounds)):
        starts = [
            word.start() for word in re.finditer(r"[^\s。！]+[。！]?|[。！]", texts[n])
        ]
        assert word_offsets.offsets(n, np.arange(first, end + 1)).tolist() == [
            *starts,
            len(texts[n]),
        ]
        if starts:
            digest = xxhash.xxh3_128_digest(" ".join(texts[n].lower().split()).encode())
            assert (
                normalized_words.digests(np.array([first]), np.array([end])).tobytes()
                == digest
            )


def test_block_stores_each_digest_once_with_its_first_document():
    row_keys = pa.array(
        [{"no_id": False, "doc_id": n, "content": 0} for n in (9, 4)], ROW_KEY_TYPE
    )
    records = np.zeros(100, occurrences.OCCURRENCE_DTYPE)
    records["key"], records["start"] = np.arange(100) % 3, np.arange(100)
    block = occurrences._build_block(
        0, [(row_keys, records, np.array([50, 50]))], any_wording=False
    )
    assert block["size"].to_pylist() == [0, 3]
