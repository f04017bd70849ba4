"""Intermediate tables stored in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from creditloom.runtime.files import FileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="creditloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


class Scratch:
    """A private temporary directory under the shared directory.

    It is deleted when the application exits or, if used as a context manager, when the ``with`` block ends.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        shared_dir = get_shared_dir(spark)
        self._folder = FileSystem(spark, shared_dir).new_folder(shared_dir, label)
        self.location = self._folder.location

    def keep(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, truncating lineage and providing size statistics."""
        path = f"{self.location}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` for reuse in a scratch table that is deleted when the application exits."""
    return Scratch(rows.sparkSession, label).keep(rows, *partition_by)
