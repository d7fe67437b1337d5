"""Spark catalog tables as write targets that can also be read and written with plain SQL.

An append inserts into the table. An overwrite or merge writes new directories and then points the table,
or the affected partitions, at them, so a failed write changes nothing. Unlike a store table, a catalog
table does not track progress, and its partitions are swapped one at a time rather than atomically.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrace.functions.sqltext import identifier, is_in_list, literal, quote
from terrace.operators.columns import columns_except, conform_to_schema
from terrace.session import (
    limit_listing_parallelism,
    parquet_defaults,
    temporary_settings,
)
from terrace.tables import layout
from terrace.tables.definition import Definition
from terrace.tables.folders import Folder
from terrace.tables.table import RewriteScope, Table
from terrace.tables.versions import CommitMetadata, Progress

# JSON table properties: the partition columns that use a derived key, and the last run's commit metadata.
_KEYED_COLUMNS = "terrace.keyedColumns"
COMMIT_METADATA_PROPERTY = "terrace.notes"


@dataclass(frozen=True)
class _CatalogEntry:
    """A table's catalog metadata. ``stored`` includes the partition keys derived from the ``keyed`` columns."""

    stored: Definition
    keyed: Sequence[str]
    provider: str
    location: str

    @property
    def declared(self) -> Definition:
        physical_to_logical = {
            layout.physical_partition_field(self.stored.schema[name]).name: name
            for name in self.keyed
        }
        schema = StructType(
            [
                field
                for field in self.stored.schema
                if field.name not in physical_to_logical
            ]
        )
        partition_by = [
            physical_to_logical.get(name, name) for name in self.stored.partition_by
        ]
        return replace(self.stored, schema=schema, partition_by=partition_by)

    @property
    def partition_text(self) -> str:
        """SQL expression that serializes a row's partition values as a JSON array of strings."""
        return f"to_json(array({', '.join(f'string({quote(name)})' for name in self.stored.partition_by)}))"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the derived partition keys and conform ``df`` to the physical schema and column order."""
        keyed_df = layout.with_partition_keys(
            conform_to_schema(df, self.declared.schema),
            (self.stored.schema[n] for n in self.keyed),
        )
        return conform_to_schema(keyed_df, self.stored.schema)


class CatalogTable:
    """A named table in the session catalog, with a write API like ``Table``'s. It need not exist yet."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def definition(self) -> Definition | None:
        return self._entry().declared if self.exists() else None

    def location(self) -> str:
        return self._entry().location

    def has_files(self) -> bool:
        return self.exists() and not self.read().isEmpty()

    def has_reached(self, progress: Progress | None) -> bool:
        if progress:
            raise ValueError(
                f"the catalog table {self.name} cannot store progress together with its rows"
            )
        return False

    def read(self) -> DataFrame:
        """Read the current rows, including external writes, without the derived partition keys."""
        self.spark.catalog.refreshTable(self.name)
        return conform_to_schema(
            self.spark.read.table(self.name), self._entry().declared.schema
        )

    def read_matching(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a superset of the rows matching the batch's keys. Catalog tables are read in full."""
        return self.read()

    def create(self, definition: Definition) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            data_dir = self._new_folder()
            Folder(self.spark, data_dir).create()
            self._register(self.name, _build_catalog_entry(definition), data_dir)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {identifier(self.name)}")

    def append(
        self,
        df: DataFrame,
        *,
        file_bytes: int | None = None,
        progress: Progress | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Insert rows by column name, creating the table or evolving its schema as needed."""
        self.has_reached(progress)
        self.create(Definition(df.schema))
        entry = self._widened(df.schema)
        rebalanced_df, settings = layout.rebalance_for_write(
            entry.arrange(df), entry.stored, file_bytes
        )
        with parquet_defaults(self.spark), settings:
            rebalanced_df.write.insertInto(self.name)
        self._note(notes)

    def overwrite(
        self,
        df: DataFrame,
        *,
        definition: Definition | None = None,
        file_bytes: int | None = None,
    ) -> None:
        """Replace all rows. Evolve the existing schema unless a new ``definition`` is given."""
        if definition is None and self.exists():
            entry = self._widened(df.schema)
        else:
            entry = _build_catalog_entry(
                (definition or Definition(df.schema)).widened(df.schema)
            )
        data_dir = self._write_new_folder(entry, df, file_bytes)
        if definition is None and not entry.stored.partition_by and self.exists():
            self._alter(f"SET LOCATION {literal(data_dir)}")
            return
        # Changing a table's location does not update its partitions, so register a staging table and rename it.
        staging_name = f"{self.name}_{uuid.uuid4().hex}"
        self._register(staging_name, entry, data_dir)
        self.drop()
        self.spark.sql(f"ALTER TABLE {identifier(staging_name)} RENAME TO {self.name}")

    def portion(self, filter_rows: Callable[[DataFrame], DataFrame]) -> RewriteScope:
        """Return a rewrite scope covering the partitions that contain rows selected by ``filter_rows``."""
        entry = self._entry()
        df = self.spark.read.table(self.name)
        partitions = [
            partition
            for (partition,) in filter_rows(df)
            .selectExpr(entry.partition_text)
            .distinct()
            .collect()
        ]
        affected_df = df.where(is_in_list(entry.partition_text, partitions))
        return RewriteScope(
            conform_to_schema(affected_df, entry.declared.schema), partitions
        )

    def rewrite(
        self,
        scope: RewriteScope,
        df: DataFrame,
        *,
        unchanged: DataFrame | None = None,
        progress: Progress | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Replace the data in ``scope`` with ``df``, then append any rows that belong to other partitions.

        ``unchanged`` holds the existing rows in the scope to retain. They are copied without a shuffle.
        """
        entry = self._entry()
        if not scope.folders:
            self.append(df, progress=progress)
        elif entry.stored.partition_by:
            self._swap_partitions(
                entry,
                scope.folders,
                self._write_new_folder(entry, df, unchanged=unchanged),
            )
        else:
            self._alter(
                f"SET LOCATION {literal(self._write_new_folder(entry, df, unchanged=unchanged))}"
            )
        self._note(notes)

    def _swap_partitions(
        self, entry: _CatalogEntry, partitions: Sequence[str], data_dir: str
    ) -> None:
        with limit_listing_parallelism(self.spark):
            staged_df = self.spark.read.schema(entry.stored.schema).parquet(data_dir)
        location_sql = "regexp_extract(_metadata.file_path, '(.*)/')"
        partition_locations = dict(
            staged_df.selectExpr(entry.partition_text, location_sql)
            .distinct()
            .collect()
        )
        for partition in partitions:
            values = (
                literal(value) if value is not None else "NULL"
                for value in json.loads(partition)
            )
            spec = ", ".join(
                f"{quote(name)} = {value}"
                for name, value in zip(entry.stored.partition_by, values)
            )
            location = (
                unquote(partition_locations[partition])
                if partition in partition_locations
                else self._new_folder()
            )
            self._alter(f"PARTITION ({spec}) SET LOCATION {literal(location)}")
        if partition_locations.keys() - set(partitions):
            self.append(
                conform_to_schema(
                    staged_df.where(~is_in_list(entry.partition_text, partitions)),
                    entry.declared.schema,
                )
            )

    def _entry(self) -> _CatalogEntry:
        [(metadata_json,)] = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {identifier(self.name)} AS JSON"
        ).collect()
        metadata = json.loads(metadata_json)
        properties = metadata.get("table_properties", {})
        keyed_columns = json.loads(properties.pop(_KEYED_COLUMNS, "[]"))
        schema = self.spark.read.table(self.name).schema
        partition_by = metadata.get("partition_columns", ())
        physical_definition = Definition(
            schema, partition_by, metadata.get("comment", ""), properties
        )
        return _CatalogEntry(
            physical_definition,
            keyed_columns,
            metadata.get("provider", "").lower(),
            metadata.get("location", ""),
        )

    def _widened(self, incoming_schema: StructType) -> _CatalogEntry:
        entry = self._entry()
        evolved_definition = entry.stored.widened(incoming_schema)
        new_columns = columns_except(
            evolved_definition.schema.names, entry.stored.schema.names
        )
        if not new_columns:
            return entry
        self._alter(f"ADD COLUMNS ({evolved_definition.column_list(new_columns)})")
        return self._entry()

    def _write_new_folder(
        self,
        entry: _CatalogEntry,
        df: DataFrame,
        file_bytes: int | None = None,
        unchanged: DataFrame | None = None,
    ) -> str:
        if entry.provider != "parquet":
            raise ValueError(
                f"rows can only be replaced in Parquet tables, unlike {self.name}"
            )
        data_dir = self._new_folder()
        retained_df = None if unchanged is None else entry.arrange(unchanged)
        layout.write_files(
            entry.arrange(df), entry.stored, data_dir, file_bytes, retained_df
        )
        return data_dir

    def _new_folder(self) -> str:
        schema_name, _, table_name = self.name.rpartition(".")
        schema_location = self.spark.catalog.getDatabase(
            schema_name or self.spark.catalog.currentDatabase()
        ).locationUri
        return f"{schema_location.rstrip('/')}/{table_name.strip('`').lower()}.data/{uuid.uuid4().hex}"

    def _register(self, name: str, entry: _CatalogEntry, data_dir: str) -> None:
        key_properties = (
            {_KEYED_COLUMNS: json.dumps(entry.keyed)} if entry.keyed else {}
        )
        physical_definition = replace(
            entry.stored, properties={**entry.stored.properties, **key_properties}
        )
        self.spark.sql(
            f"CREATE TABLE {identifier(name)} {physical_definition.clauses()} LOCATION {literal(data_dir)}"
        )
        if physical_definition.partition_by:
            with temporary_settings(
                self.spark, {"spark.sql.hive.gatherFastStats": "false"}
            ):
                self.spark.catalog.recoverPartitions(name)

    def _note(self, notes: CommitMetadata | None) -> None:
        if notes:
            self._alter(
                f"SET TBLPROPERTIES ({literal(COMMIT_METADATA_PROPERTY)} = {literal(json.dumps(notes))})"
            )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {identifier(self.name)} {clause}")


class CatalogSchema:
    """A schema in the session catalog, with a ``Store``-like API. It is created at ``location`` if missing."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark, self.name = spark, name
        location_clause = f"LOCATION {literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(name)} {location_clause}")

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.name}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def names(self, pattern: str = "*") -> list[str]:
        """List the table names matching ``pattern``, where ``*`` is a wildcard and ``|`` separates alternatives."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {identifier(self.name)} LIKE {literal(pattern)}"
        ).collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def drop(self, name: str) -> None:
        self.table(name).drop()

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Temporarily make this the current schema, so unqualified table names resolve against it."""
        previous_schema = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.name)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_schema)


# A write target: a store table, a catalog table, or the name of a catalog table.
Target = Table | CatalogTable | str


def resolve_table(spark: SparkSession, target: Target) -> Table | CatalogTable:
    return CatalogTable(spark, target) if isinstance(target, str) else target


def _build_catalog_entry(definition: Definition) -> _CatalogEntry:
    physical_definition = layout.to_physical_definition(definition)
    return _CatalogEntry(
        physical_definition,
        columns_except(definition.partition_by, physical_definition.partition_by),
        "parquet",
        "",
    )
