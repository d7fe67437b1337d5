"""Manage named tables under a root folder and query them with SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping
from contextlib import ExitStack
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from terrace.tables.catalog import CatalogSchema
from terrace.tables.folders import Folder
from terrace.tables.stream_table import StreamTable
from terrace.tables.table import Table


class Store:
    """A collection of tables under ``root``, each in a folder named after it. Table names are case-insensitive."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        path = self._path(name)
        if path not in self._tables:
            self._tables[path] = Table(self.spark, path)
        return self._tables[path]

    def stream_table(self, name: str) -> StreamTable:
        return StreamTable(self.table(name))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def names(self, pattern: str = "*") -> list[str]:
        """List the table names matching a glob pattern, where ``*`` is a wildcard and ``|`` separates alternatives."""
        patterns = pattern.lower().split("|")
        matching_names = (
            name
            for name in Folder(self.spark, self.root).names()
            if any(fnmatchcase(name, p) for p in patterns)
        )
        return [
            name
            for name in matching_names
            if _is_table_name(name) and self.table(name).exists()
        ]

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self.table(name).drop()

    def publish(self, schema: str, pattern: str = "*") -> None:
        """Register matching tables by name in a catalog schema and keep them in sync, without copying data."""
        CatalogSchema(self.spark, schema)
        for name in self.names(pattern):
            self.table(name).publish_as(f"{schema}.{name}")

    def sql(self, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run a SQL query that references the store's tables by name. ``args`` binds ``:name`` parameters.

        The session's own tables and views are also available to the query and are left unchanged.
        """
        query_tokens = set(re.findall(r"\w+", f"{query} {args}".lower()))
        catalog = self.spark.catalog
        with ExitStack() as cleanup:
            for name in query_tokens.intersection(self.names()):
                if catalog.tableExists(name) and catalog.getTable(name).isTemporary:
                    cleanup.callback(
                        self.spark.table(name).createOrReplaceTempView, name
                    )
                cleanup.callback(catalog.dropTempView, name)
                self.read(name).createOrReplaceTempView(name)
            return self.spark.sql(query, args=dict(args or {}))

    def _path(self, name: str) -> str:
        if not _is_table_name(name):
            raise ValueError(
                f"a table name has only letters, digits and underscores, unlike {name!r}"
            )
        return f"{self.root}/{name.lower()}"


def _is_table_name(name: str) -> bool:
    return re.fullmatch(r"\w+", name, re.ASCII) is not None
