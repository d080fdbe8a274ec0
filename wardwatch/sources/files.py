"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import copy
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from wardwatch.session import by_default

# Unlike the INT96 default, this encoding has the statistics needed for predicate pushdown.
_PARQUET_TIMESTAMP_CONFIG = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(uri))
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(path)

    def _at(self, path) -> Location:
        location = copy.copy(self)
        location._path = path
        return location

    def __truediv__(self, name: str) -> Location:
        return self._at(self._path_class(self._path, name)) if name else self

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return self._at(self._path.getParent())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[Location]:
        """List the entries under this directory that match `pattern`."""
        return [self._at(status.getPath()) for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the entries that match `pattern` without fetching each one from the JVM."""
        return len(self._matches(pattern))

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or ()

    def make_folder(self) -> Location:
        if not (
            self._system.isDirectory(self._path) or self._system.mkdirs(self._path)
        ):
            raise OSError(f"cannot create {self}")
        return self

    def make_temporary_folder(self) -> Location:
        """Create this directory, which must not exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._system.deleteOnExit(self._path)
        return self

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically write a small text file, which must not already exist."""
        temp_file = self.parent / f"_{uuid.uuid4().hex}"
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created."""
        self._system.delete(self._path, True)

    def move_to(self, target: Location) -> None:
        """Rename this path without overwriting. The parent directory of `target` must exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class FileCounter:
    """A counter starting at 0, stored as an entry name in `directory` and incremented by rename."""

    def __init__(self, directory: Location):
        self._folder = directory

    def value(self) -> int:
        return max((int(entry.name) for entry in self._folder.glob("*")), default=0)

    def advance(self) -> None:
        value = self.value()
        (self._folder / str(value)).make_folder().move_to(self._folder / str(value + 1))


def write_parquet(
    df: DataFrame, output_dir: Location, partition_by: str | None = None
) -> None:
    """Write `df` as Parquet to a new directory.

    Dictionary encoding is disabled for vector columns because their values rarely repeat.
    """
    vector_cols = (name for name, dtype in df.dtypes if dtype == "array<float>")
    options = {
        f"parquet.enable.dictionary#{name}.list.element": False for name in vector_cols
    }
    with by_default(df.sparkSession, _PARQUET_TIMESTAMP_CONFIG):
        df.write.options(**options).parquet(str(output_dir), partitionBy=partition_by)
