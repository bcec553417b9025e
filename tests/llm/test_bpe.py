"""Test BPE encoding against tiktoken and decoding against the original text."""

import base64
import hashlib
import os
import struct
import unicodedata
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpus import create_documents_df, read_table_rows
from tests.support import assert_same_rows
from touchline.llm import bpe, queries

BYTE_TOKENS = [bytes([value]) for value in range(256)]


def build_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def encode():
    vocab_bytes = Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    ).read_bytes()
    return build_tiktoken_encoder(map(base64.b64decode, vocab_bytes.split()[::2]))


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir, encode):
    expected = []
    for row in read_table_rows(corpus_dir):
        ids = encode(text := row["text"] or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, corpus_dir), expected)


def test_handles_unusual_whitespace_and_assigned_unicode_characters(encode):
    rng = Random(6)
    fragments = [
        *" \t\n\r\x1c\x85\xa0　'sdé1٣.😀語\0",
        "  ",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5000)]
    assigned_chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts += [
        "".join(f"a{c} {c}1" for c in assigned_chars[i : i + 50])
        for i in range(0, len(assigned_chars), 50)
    ]
    vocabulary = queries.vocabulary()
    ids = vocabulary.encode(pa.array(["sliced off", *texts])[1:])
    assert ids.to_pylist() == list(map(encode, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_ties_merge_leftmost_and_exact_token_matches_skip_merging():
    tokens = [*BYTE_TOKENS, b"aaa", b"aa", b"ba", b"ab", b"abab", b"bbb"]
    rng = Random(7)
    lengths = [*range(200), 2048, 2049, 3000, 4096, 4097]
    texts = ["bbb", "aaaaa", *("".join(rng.choices("aab", k=n)) for n in lengths)]
    ids = bpe.Vocabulary(tokens).encode(pa.array(texts)).to_pylist()
    assert ids[:2] == [[261], [256, 257]]
    assert ids == list(map(build_tiktoken_encoder(tokens), texts))


def test_segment_trees_return_minimum_after_updates():
    rng = np.random.default_rng(0)
    ranks = rng.integers(0, 5, (4, 16))
    pieces = np.arange(4)
    trees = bpe.SegmentTrees(ranks.ravel(), depth=4)
    for _ in range(100):
        positions = rng.integers(0, 16, 4)
        new_ranks = rng.integers(0, 9, 4)
        ranks[pieces, positions] = new_ranks
        trees.update(16 * pieces + positions, new_ranks)
        min_ranks, leaves = trees.least(pieces)
        assert (min_ranks == ranks.min(1)).all() and (
            leaves == 16 * pieces + ranks.argmin(1)
        ).all()


def test_token_ids_can_be_decoded_in_a_separate_step(spark):
    vocabulary = bpe.Vocabulary([*BYTE_TOKENS, b"ab"])
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, ["abé", None]), vocabulary
    )
    decoded_df = encoded_df.withColumn(
        "bytes", bpe.decode_tokens("token_ids", vocabulary)
    )
    assert_same_rows(decoded_df, [(0, [256, 0xC3, 0xA9], "abé".encode()), (1, [], b"")])
    assert vocabulary.decode(pa.array([None, [97]])).to_pylist() == [None, b"a"]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[257]]))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary(BYTE_TOKENS[1:])
