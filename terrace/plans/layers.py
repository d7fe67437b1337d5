"""Table definitions for the bronze, silver, gold and reporting layers."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from terrace.schemas import INGESTED_AT, RECORD_SCHEMA, TRIPS, UPDATED_AT, Fact
from terrace.tables.catalog import CatalogSchema
from terrace.tables.ddl import create_statement
from terrace.tables.definition import AUTO_COMPACT, SIZED_WRITES, Definition
from terrace.tables.store import Store

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
REPORTING = "reporting"

LAYER_PROPERTIES = {SIZED_WRITES: "true", AUTO_COMPACT: "true"}


def layer_definitions(
    source_schema: StructType = RECORD_SCHEMA, fact: Fact = TRIPS
) -> dict[str, Definition]:
    """Build each layer's table definition from the source schema."""
    bronze_schema = _with_columns(
        source_schema, StructField(INGESTED_AT, TimestampType())
    )
    silver_schema = _with_columns(bronze_schema, StructField(fact.ratio, DoubleType()))
    metric_cols = (fact.total, fact.avg_amount, fact.avg_ratio, fact.avg_quantity)
    gold_schema = StructType(
        [
            *(silver_schema[name] for name in fact.group),
            StructField(fact.count, LongType()),
            *(StructField(name, DoubleType()) for name in metric_cols),
        ]
    )
    if fact.time:
        silver_schema = _with_columns(
            silver_schema, StructField(UPDATED_AT, TimestampType())
        )
        gold_schema = _with_columns(
            gold_schema, StructField(fact.latest, silver_schema[fact.time].dataType)
        )
    layer_specs = {
        BRONZE: (
            bronze_schema,
            "Source rows as they arrived, with their ingestion time",
        ),
        SILVER: (silver_schema, f"Valid rows with {fact.ratio}"),
        GOLD: (gold_schema, f"Counts, totals and averages per {', '.join(fact.group)}"),
        REPORTING: (gold_schema, "Gold as published to its readers"),
    }
    return {
        name: Definition(schema, (), comment, LAYER_PROPERTIES)
        for name, (schema, comment) in layer_specs.items()
    }


def create_layers(
    store: Store | CatalogSchema,
    source_schema: StructType = RECORD_SCHEMA,
    fact: Fact = TRIPS,
) -> None:
    """Create any layer tables that do not exist yet."""
    for name, definition in layer_definitions(source_schema, fact).items():
        store.table(name).create(definition)


def layer_ddl(
    source_schema: StructType = RECORD_SCHEMA, fact: Fact = TRIPS, prefix: str = ""
) -> list[str]:
    """Return the CREATE TABLE statements for bronze, silver and gold, prepending ``prefix`` to each name."""
    definitions = layer_definitions(source_schema, fact)
    return [
        create_statement(prefix + name, definitions[name])
        for name in (BRONZE, SILVER, GOLD)
    ]


def _with_columns(schema: StructType, *fields: StructField) -> StructType:
    return StructType(
        list({field.name: field for field in (*schema, *fields)}.values())
    )
