"""A versioned Parquet table with atomic commits.

Spark writes every change to new folders. A small numbered JSON file then records the active folders
and each feed's load progress. This makes writes atomic for readers, allows a table to be rewritten
from its own rows, and makes retried batches detectable. A merge or a backfill replaces the folders
of the affected partitions. A table supports one writer at a time.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from terrace.functions.sqltext import identifier, is_in_list, quote_all
from terrace.functions.utc import now
from terrace.operators.columns import columns_except, conform_to_schema
from terrace.tables import layout
from terrace.tables.definition import AUTO_COMPACT, SIZED_WRITES, Definition
from terrace.tables.folders import Folder, OwnedFolder
from terrace.tables.layout import FOLDER
from terrace.tables.versions import (
    FolderStats,
    CommitMetadata,
    Progress,
    Version,
    VersionFolder,
)

_log = logging.getLogger(__name__)

# Auto-compact a partition once it has this many files that together fit in one target-size file.
_AUTO_COMPACT_FILE_THRESHOLD = 32

# Operations that never update or delete existing rows.
_ROW_PRESERVING_OPERATIONS = ("create", "alter", "append", "compact")


class MissingTableError(LookupError):
    """The table was never created, or has been dropped."""


@dataclass(frozen=True)
class RewriteScope:
    """The ``folders`` to rewrite, their ``rows``, and the ``base`` version they were read from."""

    rows: DataFrame
    folders: Sequence[str]
    base: Version | None = None


@dataclass(frozen=True)
class CompactionReport:
    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


class Table:
    """A handle to the table at ``path``, which need not exist yet.

    Write methods accept ``progress`` and ``notes``; both are committed atomically with the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self.data_path = f"{self.path}/data"
        self._versions = VersionFolder(Folder(spark, f"{self.path}/versions"))
        self._last_scan: tuple[Version, DataFrame] | None = None
        self._own_writes: dict[str, OwnedFolder] = {}

    def latest(self) -> Version:
        """Return the latest version, which has no definition if the table does not exist."""
        return self._versions.latest()

    def current(self) -> Version:
        """Return the latest version, or raise MissingTableError if the table does not exist."""
        version = self.latest()
        if version.definition is None:
            raise MissingTableError(f"there is no table at {self.path}")
        return version

    def version(self, version_number: int) -> Version:
        return self._versions.load(version_number)

    def definition(self) -> Definition | None:
        return self.latest().definition

    def exists(self) -> bool:
        return self.definition() is not None

    def has_files(self) -> bool:
        return bool(self.latest().folders)

    def has_reached(self, progress: Progress | None) -> bool:
        """Return whether a write with this progress has already been committed."""
        if not progress:
            return False
        committed = self.latest().progress
        return all(
            feed in committed and committed[feed] >= offset
            for feed, offset in progress.items()
        )

    def checkpoint_path(self, feed: str) -> str:
        """Return the checkpoint location for a stream into this table. Dropping the table resets the checkpoint."""
        return f"{self.path}/checkpoints/{feed}-{self.latest().drops}"

    def sink_path(self) -> str:
        """Return the data path used when a streaming file sink writes the table."""
        return f"{self.path}/rows-{self.latest().drops}"

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of a version, by default the current one. Later writes do not change the result."""
        version = version or self.current()
        if version.is_sink:
            paths = (
                [self.sink_path()] if Folder(self.spark, self.sink_path()).has() else []
            )
            return self.spark.read.schema(version.definition.schema).parquet(*paths)
        return self.read_with_folders(version).drop(FOLDER)

    def read_with_folders(self, version: Version) -> DataFrame:
        """Read a version including the ``FOLDER`` column. Filtering on it lets Spark prune files."""
        if self._last_scan is None or self._last_scan[0] is not version:
            df = layout.read_files(
                self.spark, version.definition, self.data_path, version.folders
            )
            self._last_scan = version, df
        return self._last_scan[1]

    def read_matching(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read a superset of the rows matching the batch's keys, pruning on any partition columns in ``keys``."""
        version = self.current()
        definition = version.definition
        partition_keys = columns_except(
            definition.partition_by, columns_except(definition.partition_by, keys)
        )
        if not partition_keys:
            return self.read(version)
        fields = [definition.schema[name] for name in partition_keys]
        hashes_df = conform_to_schema(batch_df, definition.schema).select(
            xxhash64(*map(layout.folder_value, fields))
        )
        hash_expr = f"xxhash64({', '.join(quote_all(layout.physical_partition_field(field).name for field in fields))})"
        predicate = is_in_list(
            hash_expr,
            [partition_hash for (partition_hash,) in hashes_df.distinct().collect()],
        )
        return layout.read_files(
            self.spark, definition, self.data_path, version.folders, predicate
        ).drop(FOLDER)

    def read_appended(self, after: int, until: Version) -> DataFrame | None:
        """Return the rows appended since version ``after``, or None if rows were also updated or deleted."""
        folders = []
        for version in map(self.version, range(after + 1, until.number + 1)):
            if version.operation not in _ROW_PRESERVING_OPERATIONS:
                return None
            if version.operation == "append":
                folders.extend(version.written_after(version.number - 1).folders)
        return layout.read_files(
            self.spark, until.definition, self.data_path, folders
        ).drop(FOLDER)

    def usage(self) -> tuple[int, int]:
        """Return the current version's file count and total size in bytes."""
        folder_stats = self.current().folders.values()
        return sum(stats.files for stats in folder_stats), sum(
            stats.bytes for stats in folder_stats
        )

    def history(self, notes_type: str = "MAP<STRING, STRING>") -> DataFrame:
        """Return one row per version with its number, operation, commit time and notes (read as ``notes_type``)."""
        schema = f"number BIGINT, operation STRING, committed_at TIMESTAMP, notes {notes_type}"
        return (
            self.spark.read.schema(schema)
            .json(self._versions.path)
            .withColumnRenamed("number", "version")
        )

    def unused_folders(self, keep_versions: int = 100) -> list[str]:
        """List the write folders not referenced by any of the last ``keep_versions`` versions.

        Retain enough versions to cover the lag of the slowest reader or downstream table.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        latest_number = self.latest().number
        retained_versions = map(
            self.version, range(1, latest_number + 1)[-keep_versions:]
        )
        used = {
            layout.get_write_folder(folder)
            for version in retained_versions
            for folder in version.folders
        }
        writes = filter(layout.is_write, Folder(self.spark, self.data_path).names())
        return [
            f"{self.data_path}/{w}"
            for w in writes
            if w not in used and layout.version_of(w) <= latest_number
        ]

    def remove_unused(self, keep_versions: int = 100) -> list[str]:
        """Delete the ``unused_folders`` written by this instance, and return the rest for external cleanup."""
        unused_paths = self.unused_folders(keep_versions)
        unowned_paths = [path for path in unused_paths if path not in self._own_writes]
        for path in set(unused_paths).difference(unowned_paths):
            self._own_writes.pop(path).remove()
        return unowned_paths

    def create(self, definition: Definition) -> None:
        """Create an empty table if it does not exist."""
        base = self.latest()
        if base.definition is None:
            self.publish(replace(base, definition=definition), "create")

    def alter(self, definition: Definition) -> None:
        """Add columns, or change the comment and properties, without rewriting any data."""
        base = self.current()
        definition.require_room_for(base.definition.schema)
        if definition.partition_by != base.definition.partition_by:
            raise ValueError("partition columns can only change in an overwrite")
        added = columns_except(definition.schema.names, base.definition.schema.names)
        self.publish(
            replace(
                base,
                definition=definition.in_order([*base.definition.schema.names, *added]),
            ),
            "alter",
        )

    def drop(self) -> None:
        """Drop the table if it exists. As with an external table, its files are not deleted."""
        base = self.latest()
        if base.definition is not None:
            self.publish(Version(base.number, drops=base.drops + 1), "drop")
            if base.view:
                self.spark.sql(f"DROP VIEW IF EXISTS {identifier(base.view)}")

    def publish_as(self, view_name: str) -> None:
        """Register a catalog view over the table's data files. Every later write refreshes the view."""
        state = replace(self.current(), view=view_name)
        self._point_view_at(state)
        if state != self.current():
            self.publish(state, "alter")

    def append(
        self,
        df: DataFrame,
        *,
        file_bytes: int | None = None,
        progress: Progress | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append by column name, creating the table or evolving its schema. No-op if ``progress`` was committed."""
        base = self.latest()
        if not self.has_reached(progress):
            definition = (base.definition or Definition(df.schema)).widened(df.schema)
            self._write(
                replace(base, definition=definition),
                "append",
                df,
                file_bytes,
                progress,
                notes,
            )

    def overwrite(
        self,
        df: DataFrame,
        *,
        definition: Definition | None = None,
        file_bytes: int | None = None,
        progress: Progress | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Replace all rows and progress. The schema evolves from ``definition`` if given, else from the stored one."""
        base = self.latest()
        definition = (definition or base.definition or Definition(df.schema)).widened(
            df.schema
        )
        truncated = replace(base, definition=definition, folders={}, progress={})
        self._write(truncated, "overwrite", df, file_bytes, progress, notes)

    def location(self) -> str | None:
        """Return the path of the latest non-empty write, if any. After an overwrite it contains all rows."""
        latest_folder = max(self.current().folders, key=layout.version_of, default=None)
        return (
            latest_folder
            and f"{self.data_path}/{layout.get_write_folder(latest_folder)}"
        )

    def portion(self, filter_rows: Callable[[DataFrame], DataFrame]) -> RewriteScope:
        """Return a rewrite scope covering every folder that contains a row selected by ``filter_rows``."""
        base = self.current()
        df = self.read_with_folders(base)
        folders = [
            folder for (folder,) in filter_rows(df).select(FOLDER).distinct().collect()
        ]
        if len(folders) < len(base.folders):
            df = layout.read_files(self.spark, base.definition, self.data_path, folders)
        return RewriteScope(df.drop(FOLDER), folders, base)

    def rewrite(
        self,
        scope: RewriteScope,
        df: DataFrame,
        *,
        unchanged: DataFrame | None = None,
        progress: Progress | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically replace the rows in ``scope`` with ``df``. The scope's base version must still be current.

        ``unchanged`` holds the rows in the scope to carry over. They are copied without a shuffle.
        """
        operation = "rewrite" if scope.folders else "append"
        self._write(
            scope.base.without(scope.folders),
            operation,
            df,
            None,
            progress,
            notes,
            unchanged,
        )

    def compact(self, file_bytes: int | None = None) -> CompactionReport:
        """In each partition, compact the folders whose average file size is at most half of ``file_bytes``.

        Other folders are not read, and the rows of an unpartitioned table are not shuffled.
        """
        base, usage_before = self.current(), self.usage()
        file_bytes = file_bytes or base.definition.file_bytes
        self._join_small_files(base, base.folders, file_bytes, least_files=2)
        return CompactionReport(*usage_before, *self.usage())

    def publish(
        self, state: Version, operation: str, notes: CommitMetadata | None = None
    ) -> Version:
        """Commit ``state`` as the next version, making the write visible to readers."""
        commit_info = {
            "operation": operation,
            "committed_at": now().isoformat(),
            "notes": notes or {},
        }
        version = replace(state, number=state.number + 1, **commit_info)
        self._versions.add(version)
        _log.info(
            "%s: %s published as version %d", self.name, operation, version.number
        )
        if version.view and self.spark.catalog.tableExists(version.view):
            self._point_view_at(version)
        return version

    def _write(
        self,
        base: Version,
        operation: str,
        df: DataFrame,
        file_bytes: int | None = None,
        progress: Progress | None = None,
        notes: CommitMetadata | None = None,
        unchanged: DataFrame | None = None,
    ) -> None:
        if base.is_sink:
            raise ValueError(
                f"only its stream can write to {self.name}; land the rows in that stream's folder"
            )
        definition = base.definition
        write_folder = layout.new_write_folder_name(base.number + 1)
        target = OwnedFolder(self.spark, f"{self.data_path}/{write_folder}")
        self._own_writes[target.path] = target
        keyed_df = layout.with_partition_keys(
            conform_to_schema(df, definition.schema), definition.partition_columns
        )
        unchanged_df = (
            None
            if unchanged is None
            else layout.with_partition_keys(unchanged, definition.partition_columns)
        )
        layout.write_files(
            keyed_df,
            layout.to_physical_definition(definition),
            target.path,
            file_bytes,
            unchanged_df,
        )
        new_folders = {
            "/".join([write_folder, *partition]): FolderStats(
                file_count, size, len(definition.schema)
            )
            for partition, (file_count, size) in target.usage_below(
                len(definition.partition_by)
            ).items()
        }
        state = replace(
            base,
            folders={**base.folders, **new_folders},
            progress={**base.progress, **(progress or {})},
        )
        committed = self.publish(state, operation, notes)
        if operation != "compact" and (
            definition.is_on(AUTO_COMPACT) or definition.is_on(SIZED_WRITES)
        ):
            candidate_folders = (
                committed.folders if definition.is_on(AUTO_COMPACT) else new_folders
            )
            self._join_small_files(
                committed,
                candidate_folders,
                definition.file_bytes,
                _AUTO_COMPACT_FILE_THRESHOLD,
            )

    def _join_small_files(
        self, base: Version, folders: Iterable[str], file_bytes: int, least_files: int
    ) -> None:
        """Compact the small files of each partition that has at least ``least_files`` of them.

        A folder's files count as small if their average size is at most ``file_bytes / least_files``.
        """
        small_file_counts = defaultdict(dict)
        for folder in folders:
            stats = base.folders[folder]
            if stats.bytes * least_files <= stats.files * file_bytes:
                small_file_counts[layout.get_partition_path(folder)][
                    folder
                ] = stats.files
        to_compact = [
            folder
            for counts in small_file_counts.values()
            if sum(counts.values()) >= least_files
            for folder in counts
        ]
        if not to_compact:
            return
        df = layout.read_files(self.spark, base.definition, self.data_path, to_compact)
        if base.definition.partition_by:
            self._write(base.without(to_compact), "compact", df, file_bytes)
        else:
            with layout.scan_partition_settings(self.spark, file_bytes):
                self._write(base.without(to_compact), "compact", df)

    def _point_view_at(self, version: Version) -> None:
        definition = version.definition
        by_column_count = defaultdict(list)
        for folder, stats in version.folders.items():
            by_column_count[stats.columns].append(folder)
        sources = [
            (
                layout.build_folder_glob(self.data_path, folders),
                column_count,
                self.data_path,
            )
            for column_count, folders in by_column_count.items()
        ]
        if version.is_sink:
            sources = [(self.sink_path(), len(definition.schema), self.sink_path())]
        query = " UNION ALL ".join(
            layout.select_statement(definition, *source)
            for source in sources or [("", 0, "")]
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {identifier(version.view)} AS {query}")
