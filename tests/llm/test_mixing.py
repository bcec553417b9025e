"""Test source targets against a reference reallocation, and the mix order for weighted fairness."""

from collections import Counter, defaultdict
from itertools import cycle

from tests.llm.corpus import read_table_rows
from tests.support import assert_same_rows, create_df
from touchline.llm import mixing, queries

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    remaining_budget, targets = 1.5 * sum(source_sizes.values()), {}
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_each_source_is_within_one_document_of_its_target(spark, corpus_dir):
    rows = [
        (r["doc_id"], r["source"], r["text"] or "") for r in read_table_rows(corpus_dir)
    ]
    rows, source_sizes = [
        (*row[:2], len(row[2].encode().split())) for row in rows
    ], Counter()
    for _, source, size in rows:
        source_sizes[source] += size
    targets = compute_expected_targets(source_sizes)
    plan_rows = queries.source_mix(spark, corpus_dir).collect()
    expected = [
        (doc_id, size, source_sizes[name], targets[name]) for doc_id, name, size in rows
    ]
    assert_same_rows([row[:4] for row in plan_rows], expected)

    source_by_doc = {(doc_id, size): name for doc_id, name, size in rows}
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[source_by_doc[row.doc_id, row.size]].append(row)
    for name, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[name]) <= max(
            row.size for row in source_rows
        )
    assert sum(row.taken for row in plan_rows) <= 1.5 * sum(source_sizes.values())


def test_every_mix_prefix_respects_weights_regardless_of_partitioning(spark, settings):
    sources = ["hot", "hot", "hot", "hot", None, "unweighted"]
    rows = [(n, "word " * (1 + n % 7), sources[n % 6]) for n in range(900)]
    weights_df = create_df(
        spark, "source string, weight int", [("hot", 3), (None, 1), ("absent", 9)]
    )
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    plan_df = mixing.plan_mix(docs, weights_df, budget=1.0, max_epochs=3)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(mixing.plan_mix(docs.repartition(5), weights_df, 1.0, 3), plan_df)

    schedule = sorted(
        (pos, row.doc_id, row.size)
        for row in plan_df.collect()
        for pos in row.positions
    )
    assert [pos for pos, _, _ in schedule] == list(range(1, len(schedule) + 1))
    word_counts = Counter()
    for _, doc_id, size in schedule:
        word_counts[sources[doc_id % 6]] += size
        assert abs(word_counts["hot"] / 3 - word_counts[None]) <= 7
    assert "unweighted" not in word_counts
    assert 0 <= sum(1 + n % 7 for n in range(900)) - word_counts.total() < 7

    hot_doc_ids = [doc_id for _, doc_id, _ in schedule if sources[doc_id % 6] == "hot"]
    assert len(set(hot_doc_ids[:600])) == 600 and hot_doc_ids[:600] != sorted(
        hot_doc_ids[:600]
    )
    assert_same_rows(
        mixing.apply_mix_plan(docs, plan_df),
        [rows[doc_id] for _, doc_id, _ in schedule],
    )
