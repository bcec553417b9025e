"""Tests for WARC/WACZ write-read round trips and for reading archives written by other tools."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tests.llm.corpus import assert_matches_reference_sql, generate_text
from tests.support import assert_same_rows, create_df
from touchline.llm import queries, warc_reader, warc_writer, zip_directory

PAGES_SCHEMA = "page_id bigint, url string, html string"


def write_external_package(
    path, index="indexes/index.cdx", archive_method=zipfile.ZIP_STORED
):
    """Write a WACZ package with three synthetic records across a plain and a gzipped WARC file."""
    archives = {"a.warc": b"", "b.warc.gz": b""}
    index_lines = [b"!meta 0 {}\n"]
    for n, name in enumerate(["a.warc", "b.warc.gz", "b.warc.gz"]):
        header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{n}\r\n"
        record = f"{header}Content-Length: 6\r\n\r\nbody {n}\r\n\r\n".encode()
        record = gzip.compress(record) if name.endswith(".gz") else record
        location = {
            "offset": str(len(archives[name])),
            "length": len(record),
            "filename": name,
        }
        index_lines.append(
            f"key 2030 {json.dumps({'url': f'urn:{n}'} | location)}\n".encode()
        )
        archives[name] += record
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\5\6" + b"a signature in the comment" * 2
        index_bytes = b"".join(
            map(gzip.compress, index_lines) if index.endswith(".gz") else index_lines
        )
        package.writestr(index, index_bytes, zipfile.ZIP_DEFLATED)
        for name, content in archives.items():
            package.writestr(f"archive/{name}", content, archive_method)
    return path


def test_round_trip_matches_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        queries.archive_pages(spark, corpus_dir), "archive_pages", corpus_dir
    )


def test_packages_roll_over_and_open_with_standard_tools(spark, tmp_path):
    rows = [
        (n, f"https://www.site.example/{n}", generate_text(n % 15, 300))
        for n in range(20)
    ]
    output_dir = tmp_path / "with space"
    pages_df = create_df(spark, PAGES_SCHEMA, rows).coalesce(1)
    assert (
        warc_writer.write_packages(
            pages_df, str(output_dir), package_bytes=5000
        ).count()
        > 2
    )
    warc_bytes = b""
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert package.read("indexes/index.cdx").startswith(b"example,site)/")
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert all(warc_bytes.count(html.encode()) == 1 for _, _, html in rows)
    assert warc_bytes.count(b"WARC-Type: revisit") == 5

    (output_dir / "pages-of-a-failed-attempt.wacz").write_bytes(path.read_bytes())
    index_df = warc_reader.read_index(warc_reader.list_packages(spark, str(output_dir)))
    assert index_df.count() == 20
    record_df = warc_reader.read_records(index_df.filter("url LIKE '%/7'")).select(
        "page_id", "payload"
    )
    assert_same_rows(record_df, [(7, rows[7][2].encode())])
    with pytest.raises(FileExistsError):
        warc_writer.write_packages(pages_df, str(output_dir))


def test_reads_external_packages_with_zip64_directories(spark, tmp_path, monkeypatch):
    write_external_package(tmp_path / "plain one.wacz")
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    zip64_path = write_external_package(
        tmp_path / "wide.wacz", index="indexes/index.cdx.gz"
    )
    assert b"PK\6\6" in zip64_path.read_bytes()
    index_df = warc_reader.read_index(warc_reader.list_packages(spark, str(tmp_path)))
    records_df = warc_reader.read_records(index_df).select(
        "page_id", "url", "record_type", "payload"
    )
    expected = [(None, f"urn:{n}", "resource", b"body %d" % n) for n in range(3)]
    assert_same_rows(records_df, expected * 2)


def test_member_lookup_avoids_full_scan_of_large_package():
    class ByteCountingReader(pa.BufferReader):
        fetched = 0

        def read_at(self, length, offset):
            self.fetched += length
            return super().read_at(length, offset)

    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr("large", bytes(5 << 20))
        package.writestr("smäll", b"needle")
    reader = ByteCountingReader(buffer.getvalue())
    member = zip_directory.list_members(reader)[1]
    assert (member.name, b"".join(member.chunks(reader))) == ("smäll", b"needle")
    assert reader.fetched < 70_000


def test_unreadable_packages_raise_error_with_file_name(tmp_path):
    (tmp_path / "cut").write_bytes(
        write_external_package(tmp_path / "whole").read_bytes()[:-90]
    )
    (tmp_path / "empty").touch()
    write_external_package(tmp_path / "unlisted", index="notes.txt")
    write_external_package(tmp_path / "deflated", archive_method=zipfile.ZIP_DEFLATED)
    errors = {
        "cut": "no ZIP",
        "empty": "no ZIP",
        "unlisted": "no index",
        "deflated": "compressed",
    }
    for name, message in errors.items():
        with pytest.raises(ValueError, match=f"{name}.*{message}"):
            list(warc_reader.index_entries((tmp_path / name).as_uri()))


@pytest.mark.parametrize(
    "coding, body, payload",
    [
        (
            b"Chunked",
            b"2\r\nab\r\nA;note=1\r\n0\r\n\r\ncdefg\r\n0\r\n\r\n",
            b"ab0\r\n\r\ncdefg",
        ),
        (b"chunked", b"0\r\n\r\n", b""),
        (b"chunked", b"<p>joined</p>", b"<p>joined</p>"),
        (b"chunked", b"ff\r\ncut short", b"ff\r\ncut short"),
        (b"identity", b"2\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n0\r\n\r\n"),
    ],
)
def test_decodes_only_complete_chunked_bodies(coding, body, payload):
    # All responses, including the malformed ones, are synthetic.
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: %b\r\n\r\n%b" % (coding, body)
    header = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    assert warc_reader.parse_record(header + block)["payload"] == payload
