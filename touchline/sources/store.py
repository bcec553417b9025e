"""A store of named Parquet tables under one root, with atomic multi-table commits.

Overwriting a Parquet folder empties it first, so a concurrent read or a crash can expose partial
data. Instead, every write goes to a new folder, and a small versioned manifest lists the current
folders::

    <root>/_data/<table>/<write id>/part-*.parquet
    <root>/_versions/0000000007.json
    <root>/<table>/touchline-*.parquet        a plain copy for other tools, after ``export``

Nothing is ever deleted; ``superseded_folders`` lists what a retention job may expire.
"""

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.sources.concurrency import run_concurrently
from touchline.sources.files import Location

log = logging.getLogger(__name__)

_VERSIONS_DIR = "_versions"
_DATA_DIR = "_data"
_BUCKET_COLUMN = "bucket"
_WRITE_ID_PATTERN = re.compile("[0-9a-f]{32}")
_EXPORT_FILE_PATTERN = re.compile(r"touchline-[0-9a-f]{32}\.parquet")
_FOLDERS_PER_MERGE = 16
# zstd compresses name columns far better; snappy is supported by every Parquet reader.
_STORAGE_CODEC = "zstd"
_EXPORT_CODEC = "snappy"
# In larger row groups, name columns overflow Parquet's dictionary and snappy does not compensate.
_CODEC_OPTIONS = {_EXPORT_CODEC: {"parquet.block.row.count.limit": 150_000}}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def collect_bucket_ids(rows: DataFrame, bucket_expr: Column) -> set[int]:
    """Collect the distinct bucket IDs. Each is a folder, so the file count bounds the result."""
    return {row[0] for row in rows.select(bucket_expr).distinct().collect()}


def repartition_by_bucket(rows: DataFrame, bucket_expr: Column) -> DataFrame:
    """Shuffle each bucket's rows into one partition, or several if the bucket is large."""
    return (
        rows.withColumn(_BUCKET_COLUMN, bucket_expr)
        .hint("rebalance", _BUCKET_COLUMN)
        .drop(_BUCKET_COLUMN)
    )


def _parse_bucket_id(folder: str) -> int | None:
    return int(folder.rpartition("=")[2]) if "=" in folder else None


class TableStore(Mapping[str, DataFrame]):
    """A snapshot of the tables under ``root`` at open time, plus this instance's own writes.

    Other readers see the writes only after ``commit``. Each root supports one writer at a time.
    ``notes`` holds JSON metadata that is committed with the tables, such as a job's progress.
    Pass ``version`` to read an earlier commit.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._root = Location(spark, root)
        if version is None:
            names = (self._root / _VERSIONS_DIR).names()
            version = max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=0
            )
        manifest = json.loads(self._manifest(version).read_text()) if version else {}
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    @classmethod
    def replacing(cls, spark: SparkSession, root: str) -> "TableStore":
        """Open ``root`` for a full refresh, where the next commit replaces all existing content."""
        store = cls(spark, root)
        store.clear()
        return store

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._tables[name]["folders"])

    def read_buckets(self, name: str, bucket_ids: Collection[int]) -> DataFrame:
        """Read only the given buckets of a table maintained by ``replace_buckets``."""
        return self._read(name, self._in_buckets(name, bucket_ids))

    def clear(self) -> None:
        """Exclude all existing tables and notes from the next commit."""
        self._tables, self.notes = {}, {}

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table with the given rows."""
        self._record(name, rows, [self._write(name, rows, partition_by)])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Call ``replace`` for several tables concurrently."""
        run_concurrently(
            self.spark, tables, lambda name: self.replace(name, tables[name])
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return only the new rows as stored.

        Compaction is tiered: every 16 appends are compacted into one folder, every 16 of those into
        another, and so on. A stream's manifest therefore grows logarithmically with its batch count.
        """
        folder = self._write(name, rows)
        self._record(name, rows, [*self._folders(name), folder])
        append_count = self._tables[name]["appends"] = (
            self._tables[name].get("appends", 0) + 1
        )
        while append_count % _FOLDERS_PER_MERGE == 0:
            folders_to_compact = self._in_buckets(name, {None})[-_FOLDERS_PER_MERGE:]
            retained_folders = [
                f for f in self._folders(name) if f not in folders_to_compact
            ]
            self._record(
                name,
                rows,
                [
                    *retained_folders,
                    self._write(name, self._read(name, folders_to_compact)),
                ],
            )
            append_count //= _FOLDERS_PER_MERGE
        return self._read(name, [folder])

    def append_to_buckets(
        self, name: str, rows: DataFrame, bucket_expr: Column
    ) -> set[int]:
        """Append rows to their buckets and return the affected bucket IDs.

        A bucket is compacted once it reaches 16 folders.
        """
        new_folders = self._write_buckets(name, rows, bucket_expr)
        self._record(name, rows, self._folders(name) + new_folders)
        affected_buckets = set(map(_parse_bucket_id, new_folders))
        folder_counts = Counter(
            map(_parse_bucket_id, self._in_buckets(name, affected_buckets))
        )
        if buckets_to_compact := {
            b for b in affected_buckets if folder_counts[b] >= _FOLDERS_PER_MERGE
        }:
            self.replace_buckets(
                name, self.read_buckets(name, buckets_to_compact), bucket_expr
            )
        return affected_buckets

    def replace_buckets(
        self,
        name: str,
        rows: DataFrame,
        bucket_expr: Column,
        also: Collection[int] = (),
        gathered: bool = False,
    ) -> set[int]:
        """Overwrite only the buckets present in ``rows`` and return their IDs.

        ``bucket_expr`` must evaluate to a non-null integer. A large bucket is written by several
        tasks. Buckets listed in ``also`` are overwritten even if that leaves them empty. Set
        ``gathered`` to skip the shuffle when each bucket is already colocated in a few partitions.
        """
        new_folders = self._write_buckets(name, rows, bucket_expr, gathered)
        affected_buckets = {*map(_parse_bucket_id, new_folders), *also}
        retained_folders = [
            f
            for f in self._folders(name)
            if _parse_bucket_id(f) not in affected_buckets
        ]
        self._record(name, rows, retained_folders + new_folders)
        return affected_buckets

    def commit(self, **notes: object) -> None:
        """Commit all writes atomically. Fails if another writer committed since the store was opened."""
        version = self.version + 1
        notes = self.notes | notes
        manifest = {"version": version, "notes": notes, "tables": self._tables}
        self._manifest(version).create_text(json.dumps(manifest))
        self.version, self.notes = version, notes
        log.info("version %d of %s holds %s", version, self._root.path, ", ".join(self))

    def create_views(self, names: Sequence[str] | None = None) -> None:
        """Create temporary views for the given tables, or for all tables by default."""
        for name in self if names is None else names:
            self[name].createOrReplaceTempView(name)

    def register(self) -> None:
        """Register each table as a view in the current database, pointing at this commit.

        Every session that shares the catalog then reads this commit, including existing sessions.
        The tables must have been written by ``replace``.
        """
        for name in self:
            (folder,) = self._folders(name)
            path = unquote((self._root / folder).uri).replace("`", "``")
            self.spark.catalog.dropTempView(name)
            # Alter an existing view, because replacing it would make it briefly unavailable.
            verb = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
            self.spark.sql(f"{verb} VIEW `{name}` AS SELECT * FROM parquet.`{path}`")

    def export(self) -> None:
        """Copy the tables to ``<root>/<table>``, where any Parquet reader sees each row once.

        Files from earlier exports, including those of dropped tables, are moved to superseded
        folders; other files are untouched. The export is not atomic, so read it after the job ends.
        """
        staging_dirs: dict[str, Location] = {}

        def stage_table(name: str) -> None:
            staging_dirs[name] = self._root / self._write(
                name, self[name], codec=_EXPORT_CODEC
            )

        run_concurrently(self.spark, self, stage_table)
        for name in {*self._root.names(), *staging_dirs} - {_DATA_DIR, _VERSIONS_DIR}:
            export_dir = self._root / name
            superseded_dir = self._root / self._new_folder(name)
            for file in filter(_EXPORT_FILE_PATTERN.fullmatch, export_dir.names()):
                (export_dir / file).move_to(superseded_dir, file)
            for file in staging_dirs[name].names() if name in staging_dirs else ():
                if file.endswith(".parquet"):
                    (staging_dirs[name] / file).move_to(
                        export_dir, f"touchline-{uuid.uuid4().hex}.parquet"
                    )

    def superseded_folders(self) -> list[str]:
        """List the folders of replaced or abandoned writes. Expire them only while no job is running."""
        current_folders = {
            "/".join(f.split("/")[:3]) for name in self for f in self._folders(name)
        }
        all_folders = [
            f"{_DATA_DIR}/{name}/{entry}"
            for name in (self._root / _DATA_DIR).names()
            for entry in filter(
                _WRITE_ID_PATTERN.fullmatch, (self._root / _DATA_DIR / name).names()
            )
        ]
        return [
            f"{self._root.path}/{folder}"
            for folder in all_folders
            if folder not in current_folders
        ]

    def _manifest(self, version: int) -> Location:
        return self._root / f"{_VERSIONS_DIR}/{version:010d}.json"

    def _folders(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self else []

    def _in_buckets(self, name: str, bucket_ids: Collection[int | None]) -> list[str]:
        return [
            folder
            for folder in self._folders(name)
            if _parse_bucket_id(folder) in bucket_ids
        ]

    def _record(self, name: str, rows: DataFrame, folders: list[str]) -> None:
        entry = {"schema": rows.schema.jsonValue(), "folders": folders}
        self._tables[name] = self._tables.get(name, {}) | entry

    def _new_folder(self, name: str) -> str:
        return f"{_DATA_DIR}/{name}/{uuid.uuid4().hex}"

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        codec: str = _STORAGE_CODEC,
    ) -> str:
        folder = self._new_folder(name)
        path = f"{self._root.path}/{folder}"
        writer = rows.write.options(**_CODEC_OPTIONS.get(codec, {}))
        writer.parquet(path, partitionBy=list(partition_by), compression=codec)
        return folder

    def _write_buckets(
        self, name: str, rows: DataFrame, bucket_expr: Column, gathered: bool = False
    ) -> list[str]:
        rows = rows if gathered else repartition_by_bucket(rows, bucket_expr)
        folder = self._write(
            name, rows.withColumn(_BUCKET_COLUMN, bucket_expr), [_BUCKET_COLUMN]
        )
        entries = (self._root / folder).names()
        return [
            f"{folder}/{entry}" for entry in entries if entry.startswith(_BUCKET_COLUMN)
        ]

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)
