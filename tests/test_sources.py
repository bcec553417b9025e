"""Test the table store, the shared scratch directory and CSV import/export."""

from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, create_df
from touchline.sources import scratch
from touchline.sources.concurrency import run_concurrently
from touchline.sources.csv_files import CsvFiles, read_csv, write_csv
from touchline.sources.store import TableStore


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    writer.replace_all({"a": spark.range(1), "b": spark.range(1)})
    assert not TableStore(spark, tmp_path)
    writer.commit(step=1)

    reader = TableStore(spark, tmp_path)
    writer.replace("a", spark.range(5, 7))
    writer.append("b", spark.range(1, 2))
    assert collect_ids(TableStore(spark, tmp_path)["a"]) == [0]
    writer.commit(other=2)

    latest = TableStore(spark, tmp_path)
    assert (collect_ids(latest["a"]), collect_ids(latest["b"])) == ([5, 6], [0, 1])
    assert latest.notes == {"step": 1, "other": 2}
    assert (collect_ids(reader["a"]), collect_ids(reader["b"])) == ([0], [0])


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.replace("a", spark.range(1))
    second_writer.replace("a", spark.range(2))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert collect_ids(TableStore(spark, tmp_path)["a"]) == [0]


def test_full_replace_retains_and_lists_superseded_folders(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("old", spark.range(1))
    store.commit()
    store = TableStore.replacing(spark, tmp_path)
    store.replace("new", spark.range(1))
    store.commit()
    assert list(TableStore(spark, tmp_path)) == ["new"]
    superseded_dirs = [str(path) for path in (tmp_path / "_data/old").iterdir()]
    for unmanaged_dir in ("notes/2030", "new/mine", "_data/old/mine"):
        (tmp_path / unmanaged_dir).mkdir(parents=True)
    assert store.superseded_folders() == superseded_dirs != []


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("touchline.sources.store._FOLDERS_PER_MERGE", 3)
    store = TableStore(spark, tmp_path)
    for n in range(10):
        assert collect_ids(
            store.append("log", spark.range(n, n + 1, numPartitions=1))
        ) == [n]
        store.append_to_buckets(
            "bucketed", spark.range(n, n + 1, numPartitions=1), lit(7)
        )
    for name in store:
        assert collect_ids(store[name]) == list(range(10))
        assert len({Path(file).parent for file in store[name].inputFiles()}) == 2


def test_only_written_buckets_are_replaced(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    bucket_expr = floor(col("id") / 10)
    assert store.replace_buckets("t", spark.range(0, 30, 5), bucket_expr) == {0, 1, 2}
    unchanged_files = store.read_buckets("t", {0, 2}).inputFiles()
    assert store.replace_buckets("t", spark.range(11, 13), bucket_expr) == {1}
    assert store.replace_buckets("t", spark.range(0), bucket_expr) == set()
    assert collect_ids(store["t"]) == [0, 5, 11, 12, 20, 25]
    assert store.read_buckets("t", {0, 2}).inputFiles() == unchanged_files
    assert collect_ids(store.read_buckets("t", {7})) == []


def test_prepartitioned_rows_are_written_without_shuffle(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    bucket_expr = floor(col("id") / 10)
    df = spark.range(0, 20, numPartitions=4)
    assert store.replace_buckets("t", df, bucket_expr, gathered=True) == {0, 1}
    assert len(store["t"].inputFiles()) == 4
    assert collect_ids(store.read_buckets("t", {1})) == list(range(10, 20))


def test_tables_are_stored_with_zstd_and_exported_with_snappy(spark, tmp_path):
    def get_codecs(pattern):
        footers = map(pq.read_metadata, tmp_path.glob(pattern))
        return {footer.row_group(0).column(0).compression for footer in footers}

    store = TableStore(spark, tmp_path)
    store.replace("t", spark.range(0, 3, numPartitions=1))
    store.export()
    assert (get_codecs("_data/t/*/*.parquet"), get_codecs("t/*.parquet")) == (
        {"ZSTD"},
        {"SNAPPY"},
    )


def test_materialize_writes_to_shared_folder(spark):
    df = scratch.materialize(spark.range(3))
    assert collect_ids(df) == [0, 1, 2]
    shared_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in df.inputFiles())


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_actions_finish_before_failure_is_raised(spark):
    results = []

    def run_action(name):
        if name == "bad":
            raise ValueError(name)
        results.append(spark.range(1).count())

    with pytest.raises(ValueError, match="bad"):
        run_concurrently(spark, ["bad", "a", "b"], run_action)
    assert results == [1, 1]


@pytest.mark.parametrize(
    "breaks", [[], ["a\rb"], ["a\nb", "a\r\nb", "\n", 'a"\n\n1,b', "end\r"]]
)
def test_csv_round_trip_preserves_non_empty_strings(spark, tmp_path, breaks):
    texts = [
        " pad ",
        "\ttab\t",
        'a "b"',
        '"',
        '""',
        "a,b",
        "\\",
        'a\\"',
        "#1",
        "null",
        "Søren 😀",
    ]
    rows = [
        (text, n, Decimal("-0.05"), text)
        for n, text in enumerate([*texts, *breaks, " "])
    ]
    rows += [(None, None, None, None)] * 2 + [("x" * 100_000, 2**63 - 1, None, "a")]
    schema = "a string, n bigint, amount decimal(5,2), b string"
    input_df = create_df(spark, schema, [*rows, ("", 0, None, "")])
    write_csv(input_df, str(tmp_path / "t.csv"))
    result_df = read_csv(spark, str(tmp_path / "t.csv"), input_df.schema)
    assert_same_rows(result_df, [*rows, (None, 0, None, None)])
    for file in Path(tmp_path, "t.csv").glob("part-*"):
        assert file.read_bytes().startswith(b"a,n,amount,b\r\n")


@pytest.mark.parametrize("line_ends", ["", "\r\n"])
def test_csv_round_trip_preserves_special_character_sequences(
    spark, tmp_path, line_ends
):
    special_chars = (
        'a ,"\\#\t\0\x1a\x85\N{BYTE ORDER MARK}\N{LINE SEPARATOR}' + line_ends
    )
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [(text, text, text) for text in texts] + [
        (text, None, None) for text in texts
    ]
    input_df = create_df(spark, "first string, middle string, last string", rows)
    write_csv(input_df, str(tmp_path / "t.csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "t.csv"), input_df.schema), rows)


EDGE_CASE_ROWS = [
    (1, "a\r\nb"),
    (2, "a\nb"),
    (3, "a\rb"),
    (4, '"\n\n,'),
    (5, ""),
    (6, None),
]
EDGE_CASE_CSV_RECORDS = [
    b'1,"a\r\nb"',
    b'2,"a\nb"',
    b'3,"a\rb"',
    b'4,"""\n\n,"',
    b'5,""',
    b"6,",
]


def test_csv_write_preserves_embedded_line_breaks(spark, tmp_path):
    df = create_df(spark, "id int, name string", EDGE_CASE_ROWS).coalesce(1)
    write_csv(df, str(tmp_path / "t.csv"), keep_empty=["name"])
    csv_bytes = max(file.read_bytes() for file in (tmp_path / "t.csv").glob("part-*"))
    assert csv_bytes == b"\r\n".join([b"id,name", *EDGE_CASE_CSV_RECORDS, b""])


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_csv_read_preserves_embedded_line_breaks(spark, tmp_path, line_end):
    (tmp_path / "a.csv").write_bytes(
        line_end.join([b'id,"long\nname"', *EDGE_CASE_CSV_RECORDS])
    )
    (tmp_path / "b.csv").write_bytes(
        line_end.join([b"id,name", *EDGE_CASE_CSV_RECORDS[4:], b""])
    )
    files = CsvFiles(spark, str(tmp_path))
    expected = EDGE_CASE_ROWS + EDGE_CASE_ROWS[4:]
    assert files.records == len(expected)
    assert_same_rows(
        files.read(StructType.fromDDL("id int, name string"), ["name"]), expected
    )


def test_large_table_is_written_as_multiple_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("touchline.sources.csv_files._ROWS_PER_FILE", 10)
    df = spark.range(0, 25, numPartitions=1)
    write_csv(df, str(tmp_path / "t.csv"))
    file_contents = [
        file.read_text().split() for file in (tmp_path / "t.csv").glob("part-*")
    ]
    assert [lines[0] for lines in file_contents] == ["id"] * 3
    assert collect_ids(read_csv(spark, str(tmp_path / "t.csv"), df.schema)) == list(
        range(25)
    )


def test_large_csv_without_multiline_records_is_split_into_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    path = tmp_path / "t.csv"
    path.write_text(
        "ID,Name\r\n" + "".join(f'{n},"a, ""{n}"""\r\n' for n in range(2000))
    )
    df = read_csv(spark, str(path), StructType.fromDDL("id int, label string"))
    assert df.select(spark_partition_id()).distinct().count() > 10
    assert_same_rows(df, [(n, f'a, "{n}"') for n in range(2000)])


def test_multiline_csv_is_read_correctly_and_other_files_stay_splittable(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    multiline_rows = [(n, f'a\r\n{n},b\n"' + "\n" * (n % 3)) for n in range(500)]
    records = (
        f'{n},"{text.replace(chr(34), 2 * chr(34))}"\r\n' for n, text in multiline_rows
    )
    (tmp_path / "broken.csv").write_bytes(("id,label\r\n" + "".join(records)).encode())
    (tmp_path / "plain.csv").write_text("id,label\n" + "-1,plain\n" * 1500)
    df = read_csv(spark, str(tmp_path), StructType.fromDDL("id int, label string"))
    assert df.filter("id = -1").select(spark_partition_id()).distinct().count() > 10
    assert_same_rows(df, multiline_rows + [(-1, "plain")] * 1500)


@pytest.mark.parametrize("note", ["one line", '"two\nlines"'])
@pytest.mark.parametrize(
    "record, complaint",
    [
        ("ET-1,1.0,", "'ET-1' is no int"),
        ('1,"1,16",', "'1,16' is no decimal"),
        ("1,1000,", "'1000' is no decimal"),
        ("1,2", "MALFORMED_RECORD"),
        ("1,2,3,4", "MALFORMED_RECORD"),
        ('1,2,"stray"quote', "stray quote"),
        ("1,2,bare\rreturn", "stray quote or line break"),
        ("", "MALFORMED_RECORD"),
        ("  ", "MALFORMED_RECORD"),
        ('1,2,"unclosed', "never closed"),
    ],
)
def test_csv_read_fails_on_malformed_record(spark, tmp_path, record, complaint, note):
    # The malformed records are synthetic.
    path = tmp_path / "t.csv"
    path.write_text(f"n,xg,note\n1,1.0,{note}\n{record}\n3,3.0,last\n")
    schema = StructType.fromDDL("n int, xg decimal(5,2), note string")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(path), schema).collect()


@pytest.mark.parametrize("least", [0, 2, 6])
def test_each_task_writes_its_partition_with_header(spark, tmp_path, least):
    df = spark.range(0, 6, numPartitions=3).filter(col("id") >= least)
    assert write_csv(df, str(tmp_path / "t.csv")) == 6 - least
    file_contents = sorted(
        file.read_text().split() for file in (tmp_path / "t.csv").glob("part-*")
    )
    expected_non_empty = [["id", str(n), str(n + 1)] for n in range(least, 6, 2)]
    assert file_contents == [["id"]] * (least > 0) + expected_non_empty


def test_gzip_csv_respects_file_row_limit_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("touchline.sources.csv_files._ROWS_PER_FILE", 2)
    df = create_df(spark, "id int, name string", EDGE_CASE_ROWS).coalesce(1)
    write_csv(df, str(tmp_path / "t.csv"), ["name"], compression="gzip")
    assert len(list((tmp_path / "t.csv").glob("part-*.gz"))) == 3
    files = CsvFiles(spark, str(tmp_path / "t.csv"))
    assert files.records == len(EDGE_CASE_ROWS)
    assert_same_rows(files.read(df.schema, ["name"]), EDGE_CASE_ROWS)
