"""Read and write small control files on any Hadoop file system: local disk, HDFS or an object store.

PySpark has no API for this, so the module calls Hadoop in the session's JVM.
"""

import uuid

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        fs = self._path(location).getFileSystem(self._settings)
        self._is_local = is_instance_of(self._gateway, fs, self._hadoop.LocalFileSystem)
        # Use the raw local file system to avoid writing checksum files next to published files.
        self._system = fs.getRawFileSystem() if self._is_local else fs

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str, *, replace: bool) -> None:
        self.write_bytes(path, text.encode("utf-8"), replace=replace)

    def write_bytes(self, path: str, content: bytes, *, replace: bool) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write.

        Raises ``FileExistsError`` if the file already exists and ``replace`` is false.
        """
        target = self._system.makeQualified(self._path(path))
        temp_path = self._path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        try:
            stream = self._system.create(temp_path, False)
            try:
                stream.write(content)
            finally:
                stream.close()
            self._rename(temp_path, target, replace)
        except Exception:
            self._system.delete(temp_path, False)
            raise

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory that is deleted when the application exits."""
        path = self._system.makeQualified(
            self._path(parent, f"{prefix}-{uuid.uuid4().hex}")
        )
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
        return OwnFolder(self._system, path)

    def _rename(self, source: JavaObject, target: JavaObject, replace: bool) -> None:
        target_exists = self._system.exists(target)
        if target_exists and not (replace and self._system.isFile(target)):
            raise FileExistsError(f"{target} exists")
        if target_exists and not self._is_local:
            self._rename_over(source, target)
        elif not self._system.rename(source, target):
            error_type = FileExistsError if self._system.exists(target) else OSError
            raise error_type(f"cannot rename {source} to {target}")

    def _rename_over(self, source: JavaObject, target: JavaObject) -> None:
        """Rename with the ``OVERWRITE`` option, since a plain rename only overwrites on the local file system."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileContext.getFileContext(target.toUri(), self._settings).rename(
            source, target, options
        )


class OwnFolder:
    """A directory created by this run. A run may only delete directories that it created."""

    def __init__(self, fs: JavaObject, path: JavaObject) -> None:
        self._system = fs
        self._path = path
        self.location: str = path.toString()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
