"""Write pages as WARC records in ZIP packages (WACZ), deduplicating payloads.

Each task attempt writes uniquely named packages, and Spark commits a manifest of those from
successful attempts, so retries and speculative execution never produce duplicate records.
"""

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct

from touchline.llm.expressions import null_to_empty
from touchline.llm.warc_reader import (
    MANIFEST,
    PAGE_ID_FIELD,
    resolve_file_system,
    list_packages,
)
from touchline.operators.joins import join_lookup
from touchline.sources.files import Location
from touchline.sources.scratch import workspace

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_URL_PARTS = re.compile(r"[a-z]+://(?:www\.)?([^/?#]*)([^#]*)")
_RECORDS_PER_PACKAGE = 100_000
_COMPRESSION_LEVEL = 1


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder and return the package URIs.

    The payload is the UTF-8 encoded html, or empty for null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the largest ID is a response record and the others are
    revisit records referring to it. Null IDs sort lowest, and all rows tied for the largest ID are
    responses. A missing URL becomes ``urn:page:<id>``; invalid URL characters are percent-encoded.
    """
    root = Location(pages_df.sparkSession, folder)
    if root.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = null_to_empty("html").cast("binary")
    page_key = struct(
        col("page_id").cast("bigint").alias("id"), sha2(payload, 256).alias("sha")
    )
    payloads_df = pages_df.select(
        page_key.alias("page"), "url", payload.alias("payload")
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    with workspace(pages_df.sparkSession) as materialize_fn:
        revisits_df = materialize_fn(
            _find_revisits(payloads_df.filter(length("payload") >= min_revisit_bytes))
        )
        manifest_df = payloads_df.join(revisits_df, "page", "left").mapInArrow(
            partial(_write_partition, root.uri, captured_at_utc, package_bytes),
            "name string",
        )
        manifest_df.write.parquet((root / MANIFEST).path)
    return list_packages(pages_df.sparkSession, folder)


def _find_revisits(payloads_df: DataFrame) -> DataFrame:
    """Map each duplicate page to its ``original``. Only narrow rows are shuffled by payload hash."""
    pages_df = payloads_df.select("page.*", "url")
    originals_df = pages_df.groupBy("sha").agg(
        F.max(struct("id", "url")).alias("original")
    )
    return (
        join_lookup(pages_df, originals_df, ["sha"], "inner")
        .filter(~col("id").eqNullSafe(col("original.id")))
        .select(struct("id", "sha").alias("page"), "original")
        .distinct()
    )


def _write_partition(
    folder: str, moment: datetime, package_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    records = (_record(moment, **row) for row in rows)
    for first_record in records:
        name = f"pages-{uuid.uuid4().hex}.wacz"
        fs.create_dir(path)
        output_stream = fs.open_output_stream(f"{path}/{name}")
        with output_stream, zipfile.ZipFile(output_stream, "w") as package:
            _write_package(
                package, chain([first_record], records), moment, package_bytes
            )
        yield pa.record_batch({"name": [name]})


def _write_package(
    package: zipfile.ZipFile,
    records: Iterator[tuple[bytes, dict]],
    moment: datetime,
    max_bytes: int,
) -> None:
    """Write records until the package is full, then add its index, page list and descriptor."""
    entries, resources = [], []

    def iter_archive_records() -> Iterator[bytes]:
        offset = 0
        for record, entry in records:
            entries.append(
                entry
                | {"offset": offset, "length": len(record), "filename": _ARCHIVE_NAME}
            )
            offset += len(record)
            yield record
            if offset >= max_bytes or len(entries) == _RECORDS_PER_PACKAGE:
                return

    def write_member(path: str, chunks: Iterable[bytes]) -> None:
        digest = hashlib.sha256()
        info = zipfile.ZipInfo(path)
        with package.open(info, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        integrity_fields = {
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": info.file_size,
        }
        resources.append(
            {"name": path.rpartition("/")[2], "path": path, **integrity_fields}
        )

    write_member(f"archive/{_ARCHIVE_NAME}", iter_archive_records())
    cdx_timestamp = f"{moment:%Y%m%d%H%M%S}"
    iso_timestamp = _format_timestamp(moment)
    index_lines = (
        f"{_surt_key(entry['url'])} {cdx_timestamp} {json.dumps(entry)}\n"
        for entry in entries
    )
    write_member("indexes/index.cdx", ["".join(sorted(index_lines)).encode()])
    page_entries = [{"format": "json-pages-1.0", "id": "pages"}]
    page_entries += ({"url": entry["url"], "ts": iso_timestamp} for entry in entries)
    write_member(
        "pages/pages.jsonl",
        ["".join(f"{json.dumps(page)}\n" for page in page_entries).encode()],
    )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(descriptor))


def _record(
    moment: datetime, page: dict, url: str | None, payload: bytes, original: dict | None
) -> tuple[bytes, dict]:
    """Build a page's gzipped WARC record and its index entry."""
    target_uri = _target_uri(page["id"], url)
    timestamp = _format_timestamp(moment)
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["id"], target_uri, page["sha"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        original_uri = _target_uri(original["id"], original["url"])
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["id"], original_uri, page["sha"]),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": timestamp,
        }
    record = _encode_headers("WARC/1.1", fields) + block + b"\r\n\r\n"
    mime = "warc/revisit" if original else "text/html"
    entry = {"url": target_uri, "mime": mime, "status": 200, "digest": digest}
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0), entry


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _format_timestamp(moment: datetime) -> str:
    return f"{moment:%Y-%m-%dT%H:%M:%SZ}"


def _target_uri(page_id: int | None, url: str | None) -> str:
    return (
        quote(url, _URL_SAFE_CHARACTERS) if url else f"urn:page:{json.dumps(page_id)}"
    )


def _record_id(page_id: int | None, target_uri: str, sha256: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {sha256}').urn}>"


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host name reversed), the sort key of web archive indexes."""
    if parts := _URL_PARTS.match(url.lower()):
        return f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    return url.lower()
