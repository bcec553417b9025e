"""Test that each pipeline stage processes the full output of the previous stage."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, read_table_rows
from touchline.llm import queries
from touchline.llm.tables import read_table
from touchline.sources.scratch import materialize


def test_output_contains_only_complete_deduplicated_high_quality_documents(
    spark, sample_dir
):
    encoded_rows = corpus_pipeline.run(spark, sample_dir).collect()
    text_by_id = {row["doc_id"]: row["text"] for row in read_table_rows(sample_dir)}
    decoded = queries.vocabulary().decode(
        pa.array([row.token_ids for row in encoded_rows])
    )
    assert decoded.to_pylist() == [
        text_by_id[row.doc_id].encode() for row in encoded_rows
    ]

    doc_counts = Counter(row.doc_id for row in encoded_rows)
    assert set(doc_counts.values()) == {1, 2} and len(doc_counts) > len(text_by_id) / 2
    rejected_rows = (
        queries.quality_scores(spark, sample_dir).filter("predicted = 0").collect()
    )
    assert rejected_rows and not doc_counts.keys() & {
        row.doc_id for row in rejected_rows
    }
    word_lists = [text_by_id[doc_id].encode().lower().split() for doc_id in doc_counts]
    shingle_sets = [
        set(zip(*(words[i:] for i in range(5)))) or {tuple(words)}
        for words in word_lists
    ]
    assert all(
        5 * len(a & b) < 4 * len(a | b)
        for n, a in enumerate(shingle_sets)
        for b in shingle_sets[:n]
    )


def test_stages_handle_edge_case_rows_and_preserve_columns(
    spark, sample_dir, odd_corpus
):
    docs = read_table(spark, odd_corpus, "documents")
    input_rows = set(docs.collect())
    rows_by_stage = {}
    *selection_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in selection_stages:
        result_df = materialize(stage(spark, docs, sample_dir))
        assert result_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
        rows_by_stage[name] = result_df.collect()
        assert rows_by_stage[name] and set(rows_by_stage[name]) <= input_rows
    assert encode(spark, docs, sample_dir).count() == docs.count()

    exact_dedup_rows = (
        queries.exact_duplicates(spark, odd_corpus).filter("kept").collect()
    )
    assert Counter(r.doc_id for r in rows_by_stage["exact_dedup"]) == Counter(
        r.doc_id for r in exact_dedup_rows
    )
    near_dedup_rows = rows_by_stage["ngram_jaccard_join"]
    assert len(near_dedup_rows) == len(set(near_dedup_rows))
    assert sum(row.text in ("one", "ONE") for row in near_dedup_rows) == 1
    assert sum(len(row.text or "") > 100_000 for row in near_dedup_rows) == 1


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"]
        and result_df.collect() == []
    )
