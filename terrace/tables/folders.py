"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from terrace.session import LineageCut, new_shared_path, parquet_defaults


class Folder:
    """A folder on the local file system, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._entry(""))

    def arrow_uri(self) -> str:
        """Return the folder's fully qualified URI for use by PyArrow on executors."""
        return (
            self._fs.makeQualified(self._entry(""))
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        statuses = self._fs.listStatus(self._entry("")) if self.has() else []
        return sorted(status.getPath().getName() for status in statuses)

    def usage_below(self, depth: int) -> dict[tuple[str, ...], tuple[int, int]]:
        """Return (file count, total bytes) for each subfolder at ``depth`` that has files, keyed by path components."""
        usage = {}
        for status in self._fs.globStatus(self._entry("/".join("*" * depth))) or ():
            path = status.getPath()
            summary = self._fs.getContentSummary(path)
            parts = path.toString().split("/")
            if file_count := summary.getFileCount():
                usage[tuple(parts[len(parts) - depth :])] = (
                    file_count,
                    summary.getLength(),
                )
        return usage

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise FileExistsError if it already exists."""
        target_path = self._entry(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A folder whose path must not already exist, making it the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.has():
            raise FileExistsError(path)

    def remove(self) -> None:
        self._fs.delete(self._entry(""), True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a temporary folder in shared storage and delete it on exit."""
    folder = OwnedFolder(spark, new_shared_path(spark, label))
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def lineage_cutter(spark: SparkSession, label: str) -> Iterator[LineageCut]:
    """Yield a function that truncates lineage by writing a DataFrame to a scratch folder and reading it back.

    Iterative jobs use it to keep query plans small and to tolerate executor loss. Results must be
    written elsewhere before the context exits.
    """
    checkpoint_ids = itertools.count()
    with scratch_folder(spark, label) as scratch_path:

        def checkpoint(rows: DataFrame) -> DataFrame:
            path = f"{scratch_path}/{next(checkpoint_ids)}"
            with parquet_defaults(rows.sparkSession):
                rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield checkpoint


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame so that all actions within the context see the same rows, even after executor loss."""
    with lineage_cutter(rows.sparkSession, "staged") as checkpoint:
        yield checkpoint(rows)
