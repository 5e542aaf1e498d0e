"""Small-file I/O and atomic directory commits on any file system that Spark supports.

Output is committed by rename, so readers never see partial results. Like Structured Streaming
checkpoints, this requires a file system with atomic renames. This module never deletes files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outskirts.runtime import create_local_df


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self.absolute().rpartition("/")[0])

    def absolute(self) -> str:
        """Return the fully qualified URI, without percent-encoding."""
        filesystem, path = self._open()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        filesystem, path = self._open()
        return filesystem.exists(path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory is missing."""
        filesystem, path = (self / pattern)._open()
        return sorted(
            status.getPath().getName() for status in filesystem.globStatus(path) or []
        )

    def matching_folders(self) -> list[str]:
        """Expand this path as a glob and return the full URIs of the matching directories."""
        filesystem, path = self._open()
        return [
            status.getPath().toString()
            for status in filesystem.globStatus(path) or []
            if status.isDirectory()
        ]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        filesystem, path = self._open()
        filesystem.mkdirs(path)

    def read_text(self) -> str:
        """Return the content of a small UTF-8 file."""
        filesystem, path = self._open()
        with closing(filesystem.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, overwriting any existing content."""
        filesystem, path = self._open()
        with closing(filesystem.create(path)) as stream:
            stream.write(text.encode())

    def publish_text(self, text: str) -> None:
        """Write ``text`` to this file atomically. Fails if the file already exists."""
        with self.publishing() as staging:
            staging.write_text(text)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. Fails if the target already exists."""
        target.require_absent()
        filesystem, path = self._open()
        destination = target._open()[1]
        filesystem.mkdirs(destination.getParent())
        if not filesystem.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this path exists."""
        if self.exists():
            raise FileExistsError(self.path)

    def draft(self) -> Location:
        """Return a unique staging path under this directory that Spark's readers ignore."""
        return self / f"_drafts/{uuid.uuid4().hex}"

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a staging path and rename it to this location if the block succeeds."""
        self.require_absent()
        staging = self.parent.draft()
        yield staging
        staging.move_to(self)

    def _open(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def read_parquet_folders(
    spark: SparkSession, folders: Iterable[Location], schema: StructType
) -> DataFrame:
    """Recursively read Parquet files from ``folders``. Return an empty DataFrame if no directories are given."""
    paths = [folder.path for folder in folders]
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
