"""Read a landing directory as one row per file, with its ``file_name`` and full ``content``.

Each file is parsed by a single task, so a feed must scale by file count rather than file size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from terrace.session import limit_listing_parallelism, temporary_settings
from terrace.tables.folders import Folder
from terrace.tables.stream_table import UNLIMITED_FILE_AGE_OPTIONS

IS_CSV = "endswith(lower(file_name), '.csv')"
IS_JSON = "endswith(lower(file_name), '.json')"

# Read files recursively, regardless of age. Without recursive lookup, a Spark stream reads the other
# files in a batch twice when one file name contains a glob character, such as "trips [1].csv".
LANDING_READ_OPTIONS = {**UNLIMITED_FILE_AGE_OPTIONS, "recursiveFileLookup": "true"}

# Paths that Spark's readers skip, and the subset that Spark and Hadoop create themselves.
_HIDDEN_PATH_PATTERN = r"/(\.|_[^/=]*(/|\z))|\._COPYING_\z"
_MARKER_FILE_PATTERN = r"/(_SUCCESS\z|_temporary/|\.[^/]*\.crc\z)"

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the non-empty files. A filter on ``file_name`` prunes files before they are opened."""
    return _decode_files(_read_files(spark, landing_dir))


def stream_landing(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Return the streaming equivalent of ``read_landing``, which emits each file once."""
    return _decode_files(stream_files(spark, landing_dir, files_per_batch))


def stream_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**LANDING_READ_OPTIONS)
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).load(landing_dir)


def find_unreadable_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the ``file_name`` and ``reason`` (empty or hidden) for each file that Spark skips.

    Listing runs on the executors: one task lists the root, then subdirectories are listed in parallel.
    """
    uri = Folder(spark, landing_dir).arrow_uri()

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = fs.FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if entries := file_system.get_file_info(
                fs.FileSelector(base.rstrip("/") + path, recursive=bool(path))
            ):
                paths = [entry.path.removeprefix(base.rstrip("/")) for entry in entries]
                yield pa.record_batch(
                    {
                        "path": paths,
                        "bytes": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                    }
                )

    top_level_df = spark.sql("SELECT '' AS path").mapInArrow(
        list_entries, "path STRING, bytes BIGINT"
    )
    subdirs_df = top_level_df.where("bytes IS NULL").repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    files_df = top_level_df.union(
        subdirs_df.mapInArrow(list_entries, top_level_df.schema)
    ).where("bytes IS NOT NULL")
    path = col("path")
    reason = (
        when(path.rlike(_HIDDEN_PATH_PATTERN), "hidden")
        .when(col("bytes") == 0, "empty")
        .alias("reason")
    )
    file_name = substring_index(path, "/", -1).alias("file_name")
    return (
        files_df.where(~path.rlike(_MARKER_FILE_PATTERN))
        .select(file_name, reason)
        .dropna()
    )


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune reads for small files, which Spark would otherwise limit to 32 per task."""
    with limit_listing_parallelism(spark), temporary_settings(
        spark, {"spark.sql.files.openCostInBytes": 64 * 1024}
    ):
        yield


def _read_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(**LANDING_READ_OPTIONS)
        .load(landing_dir)
    )


def _decode_files(files_df: DataFrame) -> DataFrame:
    strip_bom_sql = "IF(startswith(content, X'EFBBBF'), substr(content, 4), content)"
    return files_df.selectExpr(
        _file_name("_metadata.file_path"), f"string({strip_bom_sql}) AS content"
    )


def _file_name(uri_sql: str) -> str:
    return f"url_decode(replace(substring_index({uri_sql}, '/', -1), '+', '%2B')) AS file_name"
