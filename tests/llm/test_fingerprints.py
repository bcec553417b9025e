"""Test MinHash similarity estimates against the true Jaccard similarity."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import create_documents_df, generate_text
from tests.support import create_df, get_physical_plan
from touchline.llm.fingerprints import MinHash, to_hex
from touchline.llm.tables import read_table


def estimate_similarities(spark, pairs, minhash=MinHash()):
    pairs_df = create_df(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.select(
        [minhash.fingerprint(name).alias(name) for name in pairs_df.columns]
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            minhash.likeness(fingerprints_df.one, fingerprints_df.other)
        ).collect()
    ]


@pytest.mark.parametrize("shingles, bits", [(2, 4), (40, 1), (600, 4), (40, 16)])
def test_estimates_are_unbiased_with_few_or_many_empty_bins(spark, shingles, bits):
    def make_text(seed, start):
        return " ".join(f"{seed}-{i}" for i in range(start, start + shingles + 4))

    shifts = [shingles // 2] * 40 + [shingles] * 40
    pairs = [(make_text(n, 0), make_text(n, shift)) for n, shift in enumerate(shifts)]
    overlap_scores, disjoint_scores = np.reshape(
        estimate_similarities(spark, pairs, MinHash(bits=bits)), (2, 40)
    )
    tolerance = 0.07 if bits == 1 else 0.04
    assert (
        overlap_scores.mean() == pytest.approx(1 / 3, abs=tolerance / 2)
        and overlap_scores.std() < tolerance
    )
    assert disjoint_scores.min() >= 0 and disjoint_scores.mean() < tolerance / 2


def test_similarity_depends_only_on_normalized_word_sequence(spark):
    long_text = generate_text("long", 20_000)
    cases = {
        (None, " \n"): 1,
        ("Two  Wörds", "two\nwÖrds "): 1,
        ("", "word"): 0,
        ("two words", "words two"): 0,
        ("ab c", "a bc"): 0,
        (long_text, f"{long_text} {generate_text('tail', 20_000)}"): 0.5,
    }
    assert estimate_similarities(spark, list(cases)) == pytest.approx(
        list(cases.values()), abs=0.1
    )


def test_fingerprints_are_128_bytes_and_need_no_python_udf_or_shuffle(
    spark, corpus_dir
):
    docs = read_table(spark, corpus_dir, "documents")
    fingerprints_df = docs.select(to_hex(MinHash().fingerprint("text")))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(fingerprints_df))
    assert [len(bytes.fromhex(row[0])) for row in fingerprints_df.collect()] == [
        128
    ] * docs.count()


def test_similarity_is_null_for_null_fingerprint(spark):
    minhash = MinHash()
    null_fingerprint = lit(None).cast("array<bigint>")
    similarity = minhash.likeness(minhash.fingerprint("text"), null_fingerprint)
    assert create_documents_df(spark, ["text"]).select(similarity).first()[0] is None


@pytest.mark.parametrize("options", [{"bins": 100}, {"bins": 32}, {"bits": 3}])
def test_rejects_options_incompatible_with_bit_packing(options):
    with pytest.raises(ValueError):
        MinHash(**options)
