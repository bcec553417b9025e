"""Access to a data folder containing either plain Parquet tables or a built warehouse."""

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import Location
from touchline.sources.schemas import SCHEMAS
from touchline.sources.store import TableStore

Tables = Mapping[str, DataFrame]

_PRIVATE_DIR = "private"
_PUBLISHED_DIR = "published"


class ParquetFolder(Mapping[str, DataFrame]):
    """Input tables stored as ``<folder>/<table>.parquet``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(name in self for name in SCHEMAS)

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and Location(self._spark, self._path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, including files that arrive later."""
        reader = self._spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        is_file = Location(self._spark, self._path(name)).is_file()
        return reader.parquet(self._path(f"{{{name}}}" if is_file else name))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


class Warehouse:
    """Two table stores under one folder, so that access can be granted to ``published`` alone.

    ``private`` holds the raw and repaired sources, control totals and reports; ``published``
    holds only the star schema. Both record the ``load`` that produced them. Readers get the
    private commit that matches the published one, so publishing makes a new load visible
    atomically. The writing job sets ``latest`` to open the most recent commit instead.
    """

    def __init__(self, spark: SparkSession, folder: str, latest: bool = False) -> None:
        self.published = TableStore(spark, f"{folder}/{_PUBLISHED_DIR}")
        self.private = TableStore(spark, f"{folder}/{_PRIVATE_DIR}")
        while not latest and self._private_is_ahead():
            self.private = TableStore(
                spark, f"{folder}/{_PRIVATE_DIR}", self.private.version - 1
            )

    def _private_is_ahead(self) -> bool:
        stores = self.private, self.published
        return all(stores) and len({store.notes.get("load") for store in stores}) > 1

    @property
    def tables(self) -> Tables:
        """A combined mapping of both stores that reflects their subsequent writes."""
        return ChainMap(self.private, self.published)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the tables in ``data_dir`` by name, preferring warehouse tables to plain Parquet."""
    parquet_tables = ParquetFolder(spark, data_dir)
    if Location(spark, f"{data_dir}/{_PRIVATE_DIR}").exists():
        return ChainMap(Warehouse(spark, data_dir).tables, parquet_tables)
    return parquet_tables
