"""Test the toxicity and quality models for exact inference, held-out accuracy and label leakage."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, generate_text, read_table_rows
from tests.support import assert_same_rows, create_df, get_sample_data_dir
from touchline.llm import queries
from touchline.llm.additive_model import AdditiveModel
from touchline.llm.crf import forward_backward
from touchline.llm.quality import compute_text_statistics
from touchline.llm.toxicity import ToxicityTagger
from touchline.llm.training import TrainingSample

CLASSIFIER_CASES = pytest.mark.parametrize(
    "query, label, folds, fold, threshold",
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
        (queries.quality_scores, "quality", 4, 2, 0.7),
    ],
)


def is_held_out(doc_id, folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


@CLASSIFIER_CASES
def test_every_row_gets_a_score(
    spark, corpus_dir, query, label, folds, fold, threshold
):
    scored_rows = query(spark, corpus_dir).collect()
    doc_ids = [row["doc_id"] for row in read_table_rows(corpus_dir)]
    assert_same_rows(
        [row[:2] for row in scored_rows],
        [(n, is_held_out(n, folds, fold)) for n in doc_ids],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scored_rows
    )
    blank_doc_ids = {
        row["doc_id"]
        for row in read_table_rows(corpus_dir)
        if not (row["text"] or "").strip()
    }
    assert all(
        row.score == 0 for row in scored_rows if row.doc_id in blank_doc_ids - {None}
    )


@CLASSIFIER_CASES
def test_held_out_recall_is_high_for_both_classes(
    spark, query, label, folds, fold, threshold
):
    data_dir = get_sample_data_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(data_dir, "labels")
    }
    predictions = (
        query(spark, data_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    for value in (0, 1):
        is_correct = [
            predicted == value
            for doc_id, predicted in predictions
            if true_labels.get(doc_id) == value
        ]
        assert len(is_correct) > 50 and np.mean(is_correct) >= 0.9


@CLASSIFIER_CASES
def test_held_out_labels_do_not_affect_scores(
    spark, sample_dir, tmp_path, query, label, folds, fold, threshold
):
    labels = read_table_rows(sample_dir, "labels")
    for row in labels:
        row[label] ^= is_held_out(row["doc_id"], folds, fold)
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    documents = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(documents[::-1], tmp_path / "documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sample_dir))


def test_training_sample_respects_limits_and_skips_conflicting_or_null_labels(spark):
    texts = [
        None,
        "disputed",
        "unlabelled",
        "x" * 500,
        *[f"text {n}" for n in range(10, 40)],
    ]
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
        *[(n, 0) for n in range(3, 99)],
    ]
    input_dfs = create_documents_df(spark, texts), create_df(
        spark, "doc_id bigint, label int", labels
    )
    sampled_texts, is_positive = TrainingSample(max_bytes=499).draw(*input_dfs)
    assert sorted(sampled_texts.to_pylist()) == ["", *texts[4:]]
    assert sampled_texts.filter(is_positive).to_pylist() == [""]
    assert len(TrainingSample(max_documents=7).draw(*input_dfs)[0]) == 7


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(1).normal(0, 3, 11)
    is_sequence_start = np.isin(np.arange(11), [0, 1, 7])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_sequence_start
    weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
    marginals = forward_backward(scores, coupling, is_sequence_start)
    assert np.allclose(marginals.tagged, weights @ tag_sequences / weights.sum())
    assert np.allclose(marginals.with_previous, weights @ pairs / weights.sum())


def test_forward_backward_is_stable_on_long_sequences_with_extreme_scores():
    scores = np.repeat([900.0, -900.0, 900.0], 200_000)
    tag_probs = forward_backward(scores, 5.0, np.arange(len(scores)) == 0).tagged
    assert np.allclose(tag_probs, scores > 0)


def test_tagger_detects_learned_spans_at_correct_offsets(spark):
    # The insult is made up for the test.
    insult = "blorfing gnarl"
    prefixes = [f"{generate_text(n, 10)} " for n in range(60)]
    train_texts = [
        f"{prefix}{insult} {generate_text(prefix, 10)}" for prefix in prefixes
    ]
    spans = [[(len(prefix), len(prefix) + len(insult))] for prefix in prefixes]
    tagger = ToxicityTagger.fit_spans(
        [*train_texts, generate_text("clean", 3000), None], [*spans, [], []]
    )

    clean_text = generate_text("long", 200_000)
    test_texts = [
        "İ😀 lo “Blorfing GNARL” mi",
        clean_text,
        f"{clean_text} {insult} ka",
        None,
        "?!",
    ]
    tags_df = create_documents_df(spark, test_texts).select(
        "doc_id", tagger.tag("text").alias("tags")
    )
    rows = [row.tags for row in tags_df.orderBy("doc_id").collect()]
    detected = [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(test_texts, rows)
    ]
    assert detected == [["Blorfing GNARL"], [], [insult], [], []]
    assert [round(row.score) for row in rows] == [1, 0, 1, 0, 0]


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(2).normal(size=(3000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    models = [
        AdditiveModel.fit(features[:2000], labels[:2000], 30, num_pairs)
        for num_pairs in (0, 1)
    ]
    main_effects_accuracy, pairwise_accuracy = (
        np.mean((m.predict(features[2000:]) > 0.5) == labels[2000:]) for m in models
    )
    assert (
        main_effects_accuracy < 0.6
        and pairwise_accuracy > 0.9
        and (1, 3) in models[1].tables
    )


def test_text_statistics_are_independent_of_batching():
    texts = ["a a a b", "", "b b\nb b", " ", "A1!"]
    batch_stats = compute_text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        single_stats = compute_text_statistics(pa.array([text]))
        assert all(
            single_stats[name][0] == values[i] for name, values in batch_stats.items()
        )
    assert batch_stats["repeated_words"].tolist() == [0.5, 0, 0.75, 0, 0]
    assert batch_stats["repeated_lines"].tolist() == [0, 0, 0.5, 0, 0]
