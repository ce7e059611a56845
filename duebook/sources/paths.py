"""Path utilities for any Hadoop-compatible file system. No operation overwrites or deletes data."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing
from importlib import resources
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter, SparkSession

_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]")


class SharedPath:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not _HIDDEN_PATH_PATTERN.search(name))

    def data_files(self, limit: int) -> list[SharedPath]:
        """Recursively list up to ``limit`` data files that Spark would read from this path."""
        if not self.exists():
            return []
        root = str(self)
        file_iter = self._files.listFiles(self._path, True)
        data_paths = []
        while len(data_paths) < limit and file_iter.hasNext():
            file_path = file_iter.next().getPath().toString()
            if not _HIDDEN_PATH_PATTERN.search(file_path.removeprefix(root)):
                data_paths.append(SharedPath(self._spark, file_path))
        return data_paths

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def parquet_columns(self) -> list[str]:
        """Read the column names from a Parquet file's footer without starting a Spark job."""
        reader = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        schema = (
            reader.readFooter(self._files.getConf(), self._path)
            .getFileMetaData()
            .getSchema()
        )
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def create(self, text: str | Iterable[str]) -> bool:
        """Create a UTF-8 file from a string or string chunks. Return False without writing if the path exists."""
        try:
            stream = self._files.create(self._path, False)
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        with closing(stream):
            for chunk in [text] if isinstance(text, str) else text:
                stream.write(chunk.encode("utf-8"))
        return True

    def draft(self) -> SharedPath:
        """Return a unique hidden sibling path for staging writes."""
        return SharedPath(
            self._spark,
            f"{self._path.getParent().toString() or '.'}/_draft-{uuid4().hex}",
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        target.require_free()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def require_free(self) -> None:
        """Raise if the path already exists."""
        if self.exists():
            raise FileExistsError(f"{self} exists and will not be overwritten")

    def write_once(self, writer: DataFrameWriter) -> None:
        """Write a dataset atomically by staging and renaming it, so an interrupted job can be retried."""
        self.require_free()
        staging_path = self.draft()
        writer.save(str(staging_path))
        staging_path.move_to(self)


def read_text(spark: SparkSession, path: str | None, default_resource: str) -> str:
    """Read the UTF-8 file at ``path``, or the packaged ``default_resource`` if ``path`` is None."""
    if path is not None:
        return SharedPath(spark, path).read_text()
    return (resources.files("duebook") / "resources" / default_resource).read_text(
        encoding="utf-8"
    )
