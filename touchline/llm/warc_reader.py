"""Read WARC records from ZIP packages (WACZ) without extracting them.

Package indexes are loaded into a DataFrame of byte ranges. Filter it to fetch only the matching
records. Reads of a large package are split across multiple tasks.
"""

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.zip_directory import list_members, read_range
from touchline.sources.files import Location

MANIFEST = "packages.parquet"
PAGE_ID_FIELD = "WARC-Page-ID"

_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_CHUNKED = re.compile(rb"(?i)\ntransfer-encoding:.*\bchunked")
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_ENTRIES_PER_BATCH = 4096
_READ_RANGE_BYTES = 1 << 20
_MAX_GAP_BYTES = 64 << 10

_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "package": "string",
        "url": "string",
        "mime": "string",
        "start": "int64",
        "length": "int64",
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "record_id": "string",
        "refers_to_record": "string",
        "date": "string",
        "payload": "binary",
    }
)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use in a task."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` URIs from the folder's manifest, falling back to all .wacz files."""
    root = Location(spark, folder)
    if (root / MANIFEST).exists():
        manifest_df = spark.read.parquet((root / MANIFEST).path)
        return manifest_df.select(concat(lit(f"{root.uri}/"), "name").alias("package"))
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select(col("_metadata.file_path").alias("package"))


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record: package, url, mime, and byte ``start`` and ``length``.

    The job fails if a package has no index, a corrupt ZIP directory or a ZIP-compressed archive.
    """
    partitioned_df = packages_df.select("package").repartition(
        _task_count(packages_df), "package"
    )
    return partitioned_df.mapInArrow(
        _read_index_batches, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the record for each ``read_index`` row, with its HTTP body as ``payload``.

    The other columns are page_id, url, record_type, record_id, refers_to_record and date; each is
    null if the record lacks the field. Revisit records have an empty payload.
    """
    offset_bucket = floor(col("start") / _READ_RANGE_BYTES)
    return (
        index_df.select("package", "start", "length")
        .repartition(_task_count(index_df), "package", offset_bucket)
        .sortWithinPartitions("package", "start")
        .mapInArrow(_read_record_batches, from_arrow_schema(_RECORD_SCHEMA))
    )


def _task_count(df: DataFrame) -> int:
    """Return an explicit partition count, as AQE would coalesce by row size, not bytes fetched."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_file_system(package)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise ValueError(f"cannot read {package}: {error!r}") from error


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packages = chain.from_iterable(batch["package"].to_pylist() for batch in batches)
    entries = chain.from_iterable(map(index_entries, packages))
    while batch_entries := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_entries, _INDEX_ENTRY_SCHEMA)


def index_entries(package: str) -> Iterator[dict]:
    """Yield a package's CDXJ index entries, with ``start`` relative to the start of the package."""
    with _open_package(package) as file:
        members_by_name = {member.name: member for member in list_members(file)}
        indexes = [
            member
            for name, member in members_by_name.items()
            if _INDEX_NAME.fullmatch(name)
        ]
        if not indexes:
            raise ValueError("the package has no index")
        archive_ranges: dict[str, range] = {}
        for index in indexes:
            chunks = index.chunks(file)
            for line in _iter_lines(
                _decompress_gzip(chunks) if index.name.endswith(".gz") else chunks
            ):
                if not line.strip() or line.startswith(b"!"):
                    continue
                entry = json.loads(line.split(b" ", 2)[-1])
                name, offset, length = (
                    entry["filename"],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if name not in archive_ranges:
                    archive_ranges[name] = members_by_name[
                        f"archive/{name}"
                    ].stored_range(file)
                if not 0 <= offset < offset + length <= len(archive_ranges[name]):
                    raise ValueError(f"the index points beyond {name}")
                start = archive_ranges[name][offset]
                yield entry | {"package": package, "start": start, "length": length}


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a multi-member gzip stream, the format used by compressed indexes."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for package, package_entries in groupby(entries, itemgetter("package")):
        with _open_package(package) as file:
            for ranges in _coalesce_ranges(
                range(e["start"], e["start"] + e["length"]) for e in package_entries
            ):
                base_offset = ranges[0].start
                data = read_range(
                    file, base_offset, max(r.stop for r in ranges) - base_offset
                )
                records = [
                    parse_record(data[r.start - base_offset : r.stop - base_offset])
                    for r in ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _coalesce_ranges(ranges: Iterable[range]) -> Iterator[list[range]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group: list[range] = []
    for byte_range in ranges:
        if group and (
            byte_range.start - group[-1].stop > _MAX_GAP_BYTES
            or byte_range.stop - group[0].start > _READ_RANGE_BYTES
        ):
            yield group
            group = []
        group.append(byte_range)
    yield group


def parse_record(raw_record: bytes) -> dict:
    """Parse a single, optionally gzipped, WARC record into its fields."""
    record = (
        gzip.decompress(raw_record)
        if raw_record.startswith(b"\x1f\x8b")
        else raw_record
    )
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    if not version.startswith("WARC/") or len(body) < (
        length := int(fields["content-length"])
    ):
        raise ValueError("an index entry does not cover a whole WARC record")
    block = body[:length]
    page_id = fields.get(PAGE_ID_FIELD.lower(), "")
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "page_id": int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "date": fields.get("warc-date"),
        "payload": _extract_http_body(block) if is_http else block,
    }


def _extract_http_body(message: bytes) -> bytes:
    """Return the HTTP body, decoding chunked transfer encoding but not content encoding.

    Some crawlers dechunk the body but keep the header, so a body without complete chunk framing
    is returned unchanged.
    """
    headers, _, body = message.partition(b"\r\n\r\n")
    if _CHUNKED.search(headers):
        chunks, position = [], 0
        while size_match := _CHUNK_SIZE.match(body, position):
            if not (size := int(size_match[1], 16)):
                return b"".join(chunks)
            position = min(size_match.end() + size, len(body))
            chunks.append(body[size_match.end() : position])
    return body
