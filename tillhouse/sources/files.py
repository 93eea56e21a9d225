"""Hadoop file system helpers for directory listings, marker files and file headers. No rows are processed here."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tillhouse.session import session_defaults

# The directory where Spark stages output files until the write commits.
_UNCOMMITTED = "_temporary"
# Metadata files found alongside data: markers such as _SUCCESS, checksums and .DS_Store.
_METADATA_FILE_PATTERN = re.compile(r"_[A-Z_]+|\..*\.crc|\.DS_Store")
# Opening a file is I/O-bound, so files are opened concurrently.
_PARALLEL_OPENS = 32


class StoragePath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = hadoop_path(path)
        self._fs = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = hadoop_path(self._fs.makeQualified(raw_path).toString())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self._fs.exists(self._path.suffix(f"/{relative_path}"))

    def child_names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def holds_data(self) -> bool:
        """Return whether this path contains anything other than the marker and hidden files that Spark skips."""
        return any(not name.startswith(("_", ".")) for name in self.child_names())

    def skipped_data(self) -> list[str]:
        """Recursively list the files and directories that Spark's readers skip but that may contain data."""
        statuses, pattern = [self._fs.getFileStatus(self._path)], re.sub(
            r"[\\*?\[\]{}]", r"\\\g<0>", str(self)
        )
        if statuses[0].isDirectory():
            statuses.clear()
        # Glob in the JVM to avoid a Py4J call for every regular data file.
        while len(self._glob(f"{pattern}/*")):
            statuses += self._glob(f"{pattern}/[_.]*")
            pattern += "/*"
        return [
            path.toString()
            for path in (status.getPath() for status in statuses)
            if _is_skipped_data(path.getName())
        ]

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._fs.globStatus(self._spark._jvm.org.apache.hadoop.fs.Path(pattern))
            or []
        )

    def folder_uri(self) -> str:
        """Return the URI of this directory, or of a file's parent, formatted as in Spark's file metadata."""
        directory = (
            self._path
            if self._fs.getFileStatus(self._path).isDirectory()
            else self._path.getParent()
        )
        return directory.toUri().toString().rstrip("/") + "/"

    def overlaps(self, other: StoragePath) -> bool:
        """Return whether the two paths are equal or one is nested under the other."""
        prefix, other_prefix = (str(path).rstrip("/") + "/" for path in (self, other))
        return prefix.startswith(other_prefix) or other_prefix.startswith(prefix)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def _is_skipped_data(name: str) -> bool:
    is_skipped = name.startswith(".") or (name.startswith("_") and "=" not in name)
    return is_skipped and not _METADATA_FILE_PATTERN.fullmatch(name)


def read_first_bytes(
    spark: SparkSession, uris: Sequence[str], num_bytes: int
) -> list[bytes]:
    """Read at most ``num_bytes`` bytes from the start of each file."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    java_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_header(uri: str) -> bytes:
        path = hadoop_path(java_uri(uri))
        stream = path.getFileSystem(hadoop_conf).open(path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    with ThreadPoolExecutor(_PARALLEL_OPENS) as pool:
        return list(pool.map(read_header, uris))


def require_disjoint_paths(
    spark: SparkSession, protected_path: str, output_path: str
) -> None:
    """Raise if the paths overlap, as writing the output could delete or corrupt protected data such as the input."""
    if StoragePath(spark, protected_path).overlaps(StoragePath(spark, output_path)):
        raise ValueError(f"{protected_path} and {output_path} overlap")


def is_written(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains data and has no uncommitted write."""
    directory = StoragePath(spark, path)
    return directory.holds_data() and _UNCOMMITTED not in directory.child_names()


def require_written(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the input is missing or an interrupted write left it empty or incomplete."""
    if not is_written(spark, path):
        raise FileNotFoundError(f"{path} is missing or was not written to the end")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing tasks at the shuffle partition count, instead of one task per directory."""
    parallelism = spark.conf.get("spark.sql.shuffle.partitions")
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
