"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import Location

MaterializeFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_dir().name


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="touchline-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/touchline-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to shared storage and reading it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics for downstream joins. The files are deleted when the application exits.
    """
    scratch_dir = Location(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "rows")
    )
    scratch_dir.create_temporary_folder()
    return _materialize(rows, scratch_dir.path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes large intermediate tables, which are deleted on exit.

    Within the context, Spark also cleans up each step's shuffle files once the step is written, so
    a job needs disk space for its largest step rather than for all steps. Use ``materialize`` for
    results that must outlive the context.
    """
    scratch_dir = Location(spark, new_scratch_path(spark, "work"))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_dir.as_working_folder():
            yield lambda rows: _materialize(
                rows, f"{scratch_dir.path}/{uuid.uuid4().hex}"
            )
    finally:
        # When contexts overlap, only the one that changed the setting restores it.
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
