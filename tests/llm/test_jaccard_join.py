"""Test the filtered Jaccard join against a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import count_if

from tests.llm.corpus import (
    assert_matches_reference_sql,
    create_documents_df,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_df
from touchline.llm import queries
from touchline.llm.components import find_component_roots
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.shingle_sets import build_ordered_shingle_sets
from touchline.llm.tables import read_table


def similar_texts():
    """Generate a near-threshold cluster, an overlapping chain, templated texts and short texts."""
    base_text = generate_text("base", 90)
    chain_words = generate_text("chain", 200).split()
    rng = Random(1)
    texts = [replace_random_words(base_text, n % 4, n) for n in range(60)]
    texts += [" ".join(chain_words[i : i + 49]) for i in range(0, 150, 5)]
    texts += [
        f"{generate_text('template', 60)} {generate_text(n, n)}" for n in range(24)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


def shingle_set(text, width):
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def test_components_match_reference_sql(spark, corpus_dir):
    result_df = queries.near_duplicates(spark, corpus_dir)
    assert_matches_reference_sql(result_df, "near_duplicates", corpus_dir)


def test_small_blocks_and_tiles_do_not_affect_components_or_counts(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(n, text, None) for n, text in enumerate(similar_texts())]
    )
    join = JaccardJoin(block_bytes=6000, tile_shingles=2000)
    result_df = join.components(read_table(spark, data_dir, "documents"))
    assert_matches_reference_sql(
        result_df.drop("kept", "row_key"), "near_duplicates", data_dir
    )
    assert all(
        row.kept == (row.doc_id == row.component_id) for row in result_df.collect()
    )


def test_skipping_connected_pairs_does_not_affect_components(spark):
    texts = similar_texts()
    shingle_sets, roots = [shingle_set(text, 5) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            roots_to_merge = roots[i], roots[j]
            roots = [
                min(roots_to_merge) if root in roots_to_merge else root
                for root in roots
            ]
    result_df = JaccardJoin(tile_shingles=300).components(
        create_documents_df(spark, texts), count_links=False
    )
    expected = [(doc_id, root, None) for doc_id, root in enumerate(roots)]
    assert_same_rows(result_df.select("doc_id", "component_id", "n_links"), expected)


def test_deduplicates_large_cluster_without_comparing_all_pairs(spark):
    pair_counts = []

    class PairCountingJoin(JaccardJoin):
        def _join(self, sets, cells, *args):
            pair_count = count_if("probes") * count_if("is_indexed")
            pair_counts.extend(
                row[-1]
                for row in cells.groupBy("cell", "part").agg(pair_count).collect()
            )
            return super()._join(sets, cells, *args)

    texts = [f"{generate_text('group', 60)} ending{n}" for n in range(400)] + [
        generate_text("alone", 60)
    ]
    deduplicated_df = PairCountingJoin(tile_shingles=2560).deduplicate(
        create_documents_df(spark, texts)
    )
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (400,)])
    assert 0 < sum(pair_counts) < 400**2 / 5


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 35)])
def test_each_similar_pair_of_sets_is_reported_once(spark, width, percent):
    texts, set_ids = similar_texts(), {}
    expected_members = [
        (n, set_ids.setdefault(shingle_set(t, width), n)) for n, t in enumerate(texts)
    ]
    expected_links = [
        (set_ids[left], set_ids[right], len(left & right), len(left | right))
        for left, right in combinations(set_ids, 2)
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    links_df, members_df = JaccardJoin(width, percent, tile_shingles=3000).pairs(
        create_documents_df(spark, texts)
    )
    assert_same_rows(
        [(*sorted(row[:2]), *row[2:]) for row in links_df.collect()], expected_links
    )
    assert_same_rows(members_df, expected_members)
    assert percent != 80 or any(
        5 * intersection_size == 4 * union_size
        for *_, intersection_size, union_size in expected_links
    )


def test_shingles_are_ordered_rarest_first_and_unmatchable_sets_are_pruned(spark):
    texts = ["all most few", "all most few", "all most", "all", "all solo"]
    rows = (
        build_ordered_shingle_sets(create_documents_df(spark, texts), 1, 80, 1 << 20)
        .orderBy("row_key")
        .collect()
    )
    rare, common, most_common = rows[0].shared
    assert [row.shared for row in rows[2:]] == [
        [common, most_common],
        [most_common],
        None,
    ]
    assert rare < common < most_common


def test_finds_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = Random(2).sample(range(100, 164), 64)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(999, n) for n in range(5, 50)],
        (7, 7),
        (2, 2),
        (5, 999),
    ]
    roots_df = find_component_roots(create_df(spark, "a bigint, b bigint", edges))
    expected = [(n, 100) for n in range(101, 164)] + [
        (n, 5) for n in [*range(6, 50), 999]
    ]
    assert_same_rows(roots_df, expected)
