"""Define tables with SQL DDL. Statements run against Spark's catalog, and a store persists the results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from terrace.functions.sqltext import quote
from terrace.session import new_shared_path
from terrace.tables.catalog import CatalogSchema
from terrace.tables.definition import Definition
from terrace.tables.store import Store

# Logical plan node names for statements that only create or drop tables, or change their definitions.
_DDL_PLAN_NODES = (
    "CreateTable",
    "DropTable",
    "AddColumns",
    "CommentOnTable",
    "SetTableProperties",
    "UnsetTableProperties",
)


def create_statement(name: str, definition: Definition) -> str:
    """Build the ``CREATE TABLE IF NOT EXISTS`` statement for a table definition."""
    return f"CREATE TABLE IF NOT EXISTS {quote(name)} {definition.clauses()}"


def execute_ddl(namespace: Store | CatalogSchema, *statements: str) -> None:
    """Run statements in order. Each either takes effect or raises an error.

    For a catalog schema, statements go directly to Spark. A store supports creating and dropping tables,
    adding columns, and setting comments and properties. It rejects anything else before running any statement.
    """
    if isinstance(namespace, CatalogSchema):
        with namespace.in_use():
            for statement in statements:
                namespace.spark.sql(statement)
        return
    parser = namespace.spark._jsparkSession.sessionState().sqlParser()
    for statement in statements:
        if parser.parsePlan(statement).nodeName() not in _DDL_PLAN_NODES:
            raise ValueError(
                f"a store's DDL only defines tables; write rows with the table writers: {statement}"
            )
    with _temporary_schema(namespace.spark) as temp_schema:
        for statement in statements:
            _execute_on_store(statement, namespace, temp_schema)


def _execute_on_store(statement: str, store: Store, temp_schema: CatalogSchema) -> None:
    """Run a statement on empty copies of the tables it references, then apply the changes to the store."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    old_definitions = {}
    for name in tokens.intersection(store.names()):
        store.spark.sql(create_statement(name, store.table(name).definition()))
        old_definitions[name] = temp_schema.table(name).definition()
    store.spark.sql(statement)
    new_definitions = {
        name: temp_schema.table(name).definition()
        for name in tokens.intersection(temp_schema.names())
    }
    for name in old_definitions.keys() - new_definitions.keys():
        store.drop(name)
    for name, definition in new_definitions.items():
        if name not in old_definitions:
            store.table(name).create(definition)
        elif definition != old_definitions[name]:
            store.table(name).alter(definition)


@contextmanager
def _temporary_schema(spark: SparkSession) -> Iterator[CatalogSchema]:
    schema = CatalogSchema(
        spark, f"terrace_ddl_{uuid.uuid4().hex}", new_shared_path(spark, "ddl")
    )
    try:
        with schema.in_use():
            yield schema
    finally:
        spark.sql(f"DROP SCHEMA {schema.name} CASCADE")
