"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import Location

# A Parquet file below this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning a single small file so costly per-row work uses all cores."""
    df = read_table(spark, data_dir, name)
    location = Location(spark, f"{data_dir}/{name}.parquet")
    if location.is_file() and location.size() < _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
