"""Helpers for features that PySpark has no Python API for: small file operations and query plan size estimates.

File access uses the Hadoop FileSystem API, so every scheme and credential configured on the cluster is supported.
This is the only module that calls the JVM directly.
"""

import errno
import os
import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class Storage:
    """Metadata operations and small text file I/O on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, location: str):
        path = self._path_type(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.getFileStatus(path).isDirectory()

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, path = self._resolve(folder)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of a location, with its scheme and absolute path."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def mounted_path(self, location: str) -> str:
        """Return the absolute OS path of a location. Raises ValueError if it is not on a mounted file system."""
        uri = self._path_type(location).toUri()
        if (uri.getScheme() or self._resolve(location)[0].getScheme()) != "file":
            raise ValueError(f"{location} is not on a mounted file system")
        return os.path.abspath(uri.getPath())

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def modified(self, location: str) -> int:
        """Return the modification time. For a folder, this is when its list of entries last changed."""
        fs, path = self._resolve(location)
        return fs.getFileStatus(path).getModificationTime()

    def stamp(self, location: str) -> str:
        """Return a fingerprint for detecting rewrites, based on modification time, file count and size."""
        fs, path = self._resolve(location)
        summary = fs.getContentSummary(path)
        return f"{location}:{self.modified(location)}:{summary.getFileCount()}:{summary.getLength()}"

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Create a text file atomically. With concurrent writers, all but one get FileExistsError.

        This relies on hard links on mounted storage, and elsewhere on a rename that does not overwrite.
        """
        fs, path = self._resolve(location)
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if fs.getUri().getScheme() == "file" and self._linked(
                temp_path.toString(), location
            ):
                return
            if fs.exists(path) or not fs.rename(temp_path, path):
                raise (FileExistsError if fs.exists(path) else OSError)(
                    f"could not create {location}"
                )
        finally:
            fs.delete(temp_path, False)

    def _linked(self, source: str, target: str) -> bool:
        """Hard-link ``source`` to ``target``, which must not exist. Return False if hard links are unsupported."""
        try:
            os.link(self.mounted_path(source), self.mounted_path(target))
        except OSError as error:
            if error.errno not in (errno.EPERM, errno.ENOSYS, errno.ENOTSUP):
                raise
            return False
        return True

    def create_temporary_folder(self, location: str) -> None:
        """Create a folder that is deleted when the application exits. It must not exist yet."""
        fs, path = self._resolve(location)
        if fs.exists(path) or not fs.mkdirs(path):
            raise OSError(f"could not create {location}")
        fs.deleteOnExit(path)


def escape_glob_path(location: str) -> str:
    """Escape glob characters so that Spark readers treat path segments such as ``[MP3]`` literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", location)


def is_broadcast_by_spark(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for a DataFrame is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
