"""Test that Grace hash deduplication matches direct comparison, regardless of how often it spills."""

from tests.llm.corpus import (
    assert_matches_reference_sql,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_df
from touchline.llm import exact_dedup, queries
from touchline.llm.tables import read_table


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    result_df = queries.exact_duplicates(spark, corpus_dir)
    assert_matches_reference_sql(result_df, "exact_duplicates", corpus_dir)


def test_overflowing_buckets_are_repartitioned(spark, tmp_path, monkeypatch):
    texts = [
        "the hot text" if n % 3 == 0 else generate_text(n % 20, 100) for n in range(150)
    ]
    rows = [(n, text, None) for n, text in enumerate([*texts, "x" * 9000, "x" * 9000])]
    data_dir = write_corpus(tmp_path, rows)
    depths = []
    original_settle = exact_dedup._settle

    def record_depth(records, depth, *args):
        depths.append(depth)
        return original_settle(records, depth, *args)

    monkeypatch.setattr(exact_dedup, "_settle", record_depth)
    groups_df = exact_dedup.group_duplicates(
        read_table(spark, data_dir, "documents"), table_bytes=6000
    )
    assert_matches_reference_sql(
        groups_df.drop("row_key"), "exact_duplicates", data_dir
    )
    assert max(depths) >= 2


def test_hash_collisions_do_not_merge_distinct_texts():
    table = exact_dedup.ContentHashTable(1 << 14, hash_of=lambda content: -1)
    groups = [
        table.find_or_add(content) for content in (b"a", b"b", b"", b"a", b"", b"b")
    ]
    assert [group.content for group in groups] == [b"a", b"b", b"", b"a", b"", b"b"]
    assert len(set(map(id, groups))) == 3


def test_full_hash_table_accepts_duplicates_but_rejects_new_texts():
    table = exact_dedup.ContentHashTable(2048)
    assert table.find_or_add(b"x" * 5000) is table.find_or_add(b"x" * 5000) is not None
    assert table.find_or_add(b"y") is None


def test_deduplication_keeps_one_complete_row_per_text(spark):
    rows = [(2, "a  b", "x"), (1, "a\nb", "z"), (1, "a\nb", "y"), (None, "a b", "x")]
    rows += [(1, "other", "x"), (None, None, "x"), (None, None, "x"), (5, " a b", None)]
    deduplicated_df = exact_dedup.deduplicate_documents(
        create_df(spark, "doc_id bigint, text string, kept string", rows)
    )
    assert_same_rows(deduplicated_df, [rows[2], rows[4], rows[5], rows[7]])


def test_spill_tables_are_cleaned_up_after_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "touchline.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    groups_df = exact_dedup.group_duplicates(
        create_documents_df(spark, ["a", "a", "b"])
    )
    assert groups_df.count() == 3
    assert len(list(tmp_path.iterdir())) == 1
