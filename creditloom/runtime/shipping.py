"""Distributes the library so Python tasks can import it on executors where it is not installed."""

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from creditloom.runtime.files import FileSystem
from creditloom.runtime.scratch import Scratch

_PACKAGE = "creditloom"
_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules as a zip to all current and future executors, once per application."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, resources.files(_PACKAGE), _PACKAGE)
        zip_path = f"{Scratch(spark, 'library').location}/{_PACKAGE}-modules.zip"
        FileSystem(spark, zip_path).write_bytes(
            zip_path, buffer.getvalue(), replace=False
        )
        context.addPyFile(zip_path)
        _shipped_app_ids.add(context.applicationId)


def _add_modules(
    archive: zipfile.ZipFile, folder: Traversable, archive_path: str
) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{archive_path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_path}/{entry.name}", entry.read_bytes())
