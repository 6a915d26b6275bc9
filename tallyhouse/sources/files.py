"""Directory listings and success markers on any file system that Spark supports."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, regexp_extract

from tallyhouse.errors import ReconciliationError

SUCCESS_MARKER = "_SUCCESS"
# Name prefixes that Spark skips when reading data, as used by markers and staging directories.
HIDDEN = ("_", ".")
GLOB_CHARACTERS = "\\*?[]{},"


class StoredFile(NamedTuple):
    """File metadata from a directory listing."""

    name: str
    uri: str
    size: int


def escape_glob(text: str) -> str:
    """Escape ``text`` so that a Hadoop glob pattern matches it literally."""
    return "".join(f"\\{char}" if char in GLOB_CHARACTERS else char for char in text)


def spark_path(uri: str) -> str:
    """Convert a URI to a glob-escaped path that Spark's readers resolve to exactly that file."""
    return escape_glob(unquote(uri))


def create_file_list_df(spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
    """Return one row per file, repartitioned across all cores. ``files`` must not be empty."""
    files_df = spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files])
    )
    return files_df.repartition(spark.sparkContext.defaultParallelism)


def read_binary_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read non-empty files of up to 2 GB on the executors as ``uri, content`` rows.

    Spark skips hidden files even when their paths are given explicitly, so they are read under
    aliases from a Hadoop ViewFs mount table scoped to this read.
    """
    mount_table = uuid.uuid4().hex
    hidden_uris = [uri for uri in uris if uri.rpartition("/")[2].startswith(HIDDEN)]
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link./{i}": uri
        for i, uri in enumerate(hidden_uris)
    }
    aliases = [f"viewfs://{mount_table}/{i}" for i in range(len(hidden_uris))]
    visible_paths = map(spark_path, sorted(set(uris).difference(hidden_uris)))
    files_df = (
        spark.read.format("binaryFile")
        .options(**mounts)
        .load([*visible_paths, *aliases])
    )

    path = col("_metadata.file_path")
    alias_index = regexp_extract(path, rf"^viewfs://{mount_table}/(\d+)", 1).try_cast(
        "int"
    )
    original_uri = get(lit(hidden_uris).cast("array<string>"), alias_index)
    return files_df.select(coalesce(original_uri, path).alias("uri"), "content")


def open_in_task(uri: str) -> pa.NativeFile:
    """Open a file with PyArrow. Supports mounted directories, HDFS and cloud object stores."""
    scheme, _, remainder = uri.partition(":")
    filesystem, path = fs.FileSystem.from_uri(
        f"s3:{remainder}" if scheme == "s3a" else uri
    )
    return filesystem.open_input_file(path)


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """List the sorted child names that start with ``prefix``; empty if the path is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"{escape_glob(prefix)}*"
        )
        children = self._system.listStatus(self._path, glob_filter)
        return sorted(child.getPath().getName() for child in children)

    def files(self) -> list[StoredFile]:
        """List the directory's files non-recursively, sorted by name and including hidden ones."""
        children = self._system.listStatus(self._path) if self.exists() else []
        path_sizes = (
            (child.getPath(), child.getLen()) for child in children if child.isFile()
        )
        return sorted(
            StoredFile(p.getName(), p.toUri().toASCIIString(), size)
            for p, size in path_sizes
        )

    def rename(self, name: str) -> None:
        """Rename the file within its directory. The target must not already exist."""
        target = self._make_path(self._path.getParent(), name)
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise ReconciliationError(f"cannot rename {self._path} to {name}")

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._path)
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing contents."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def require_replaceable(self, data_prefix: str = "part-") -> None:
        """Raise if the path contains anything other than the output of an earlier Spark write."""
        unexpected_names = [
            name for name in self.names() if not name.startswith((data_prefix, *HIDDEN))
        ]
        if unexpected_names:
            raise ReconciliationError(
                f"will not replace {self._path}, which holds {unexpected_names[0]}"
            )

    def completed_at(self) -> int | None:
        """Return the success marker's modification time in epoch ms, or ``None`` if missing."""
        marker = self._make_path(self._path, SUCCESS_MARKER)
        if not self._system.exists(marker):
            return None
        return self._system.getFileStatus(marker).getModificationTime()

    def is_complete(self) -> bool:
        """Return whether the directory has a success marker, meaning its write completed."""
        return self._system.exists(self._make_path(self._path, SUCCESS_MARKER))

    def mark_complete(self) -> None:
        """Create or refresh the success marker, since not every output committer writes one."""
        self._system.create(self._make_path(self._path, SUCCESS_MARKER), True).close()
