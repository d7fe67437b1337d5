"""Jobs that use session catalog tables, which plain SQL can also read and write.

The tables persist after the job ends. Each job creates new schemas unless names are provided.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from terrace.functions import money
from terrace.functions.sqltext import identifier, literal, named
from terrace.jobs.common import (
    split_deliveries,
    cumulative_deliveries,
    add_literal_columns,
    load,
    create_schema,
    create_store,
    run_time,
)
from terrace.operators.expectations import DROP, TRIP_EXPECTATIONS, Expectation
from terrace.plans.corrections import merge_batch_into_layers
from terrace.plans.layers import BRONZE, SILVER
from terrace.plans.loads import load_new_rows
from terrace.schemas import TRIPS
from terrace.tables.catalog import CatalogSchema
from terrace.tables.ddl import create_statement, execute_ddl
from terrace.tables.definition import Definition
from terrace.tables.writers import write_bronze, write_table

_WITH_TRIP_ID = (
    *TRIP_EXPECTATIONS,
    Expectation("has_trip_id", "trip_id IS NOT NULL", DROP),
)
_BOOKING_COLUMNS = "booking_channel STRING, booking_fee DOUBLE, rider_note STRING"


def medallion_catalog_environments(
    spark: SparkSession,
    data_dir: str,
    prod_schema: str | None = None,
    dev_schema: str | None = None,
) -> DataFrame:
    """Merge trips into prod, and corrections into dev and then prod. Return catalog table metrics after each run."""
    environments = {
        "prod": create_schema(spark, prod_schema),
        "dev": create_schema(spark, dev_schema),
    }
    runs = (
        ("raw_trips", "prod"),
        ("trip_corrections", "dev"),
        ("trip_corrections", "prod"),
    )
    snapshots = create_store(spark).table("seen_by_sql")
    for run_number, (source, target) in enumerate(runs, start=1):
        batch, schema = load(spark, data_dir, source), environments[target]
        merge_batch_into_layers(
            batch,
            schema,
            run_time(run_number),
            TRIPS,
            _WITH_TRIP_ID,
            export_by=TRIPS.group,
        )
        layer_metrics = (
            _select_zone_metrics(schema, layer).selectExpr(
                f"{run_number} AS run_number", f"'{name}' AS environment", "*"
            )
            for name, schema in environments.items()
            for layer in schema.names()
        )
        snapshots.append(reduce(DataFrame.union, layer_metrics))
    return snapshots.read()


def catalog_shared_table_load(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Load new records by high-water mark into a table that another writer creates and appends to with SQL."""
    trips, table = (
        load(spark, data_dir),
        table or create_schema(spark).table("trips").name,
    )
    snapshots = cumulative_deliveries(trips)
    external_df = add_literal_columns(split_deliveries(trips)[2], load_number=0)

    def run_load(load_number: int, source: DataFrame) -> None:
        load_new_rows(
            add_literal_columns(source, load_number=load_number),
            table,
            "received_at",
            ["record_id"],
        )

    spark.sql(
        f"CREATE TABLE {identifier(table)} ({external_df.schema.toNullable().toDDL()}) USING parquet"
    )
    run_load(1, snapshots[1])
    spark.sql(
        f"INSERT INTO {identifier(table)} SELECT * FROM {{rows}}", rows=external_df
    )
    run_load(2, snapshots[3])
    run_load(3, snapshots[3])
    return spark.read.table(table)


def catalog_schema_migration(
    spark: SparkSession, data_dir: str, schema_name: str | None = None
) -> DataFrame:
    """Migrate a staging table of booked trips into bronze using DDL, and snapshot the schema after each step."""
    schema = create_schema(spark, schema_name)
    snapshots = create_store(spark).table("described")
    sources = {
        BRONZE: load(spark, data_dir),
        "staging": load(spark, data_dir, "booked_trips"),
    }
    create_statements = [
        create_statement(name, Definition(df.schema)) for name, df in sources.items()
    ]

    def snapshot_schema(step: int) -> None:
        columns = reduce(
            DataFrame.union,
            (_describe_columns(schema, name) for name in schema.names()),
        )
        snapshots.append(columns.selectExpr(f"{step} AS step_number", "*"))

    execute_ddl(schema, *create_statements)
    snapshot_schema(1)
    for name, df in sources.items():
        write_table(df, f"{schema.name}.{name}")
    execute_ddl(schema, *create_statements)
    snapshot_schema(2)
    execute_ddl(schema, f"ALTER TABLE {BRONZE} ADD COLUMNS ({_BOOKING_COLUMNS})")
    snapshot_schema(3)
    write_bronze(schema.read("staging"), f"{schema.name}.{BRONZE}")
    snapshot_schema(4)
    execute_ddl(schema, "DROP TABLE IF EXISTS staging", "DROP TABLE IF EXISTS staging")
    snapshot_schema(5)
    return snapshots.read()


def _select_zone_metrics(schema: CatalogSchema, layer: str) -> DataFrame:
    df = schema.spark.read.table(f"{schema.name}.{layer}")
    if layer in (BRONZE, SILVER):
        aggregates = count("*").alias("total_trips"), expr(
            money.build_sum_state("fare_amount")
        ).alias("fares")
        df = (
            df.groupBy("pickup_zip")
            .agg(*aggregates)
            .withColumn("total_revenue", expr(money.rounded_total("fares")))
        )
    return df.selectExpr(
        f"{literal(layer)} AS layer", "pickup_zip", "total_trips", "total_revenue"
    )


def _describe_columns(schema: CatalogSchema, name: str) -> DataFrame:
    df = schema.spark.read.table(f"{schema.name}.{name}")
    column_stats = (
        struct(
            *map(lit, (field.name, ordinal, field.dataType.simpleString())),
            count(named(field.name)),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    )
    stats_df = df.select(
        count("*").alias("table_rows"), array(*column_stats).alias("columns")
    )
    metadata_cols = ("column_name", "ordinal", "data_type")
    exploded_df = stats_df.select(
        "table_rows", inline("columns").alias(*metadata_cols, "filled_rows")
    )
    return exploded_df.select(
        lit(name).alias("table_name"), *metadata_cols, "table_rows", "filled_rows"
    )
