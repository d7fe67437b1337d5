"""Jobs driven by SQL statements: DDL, transformations and user-supplied queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from terrace.jobs.common import load, create_store, run_time
from terrace.operators.cleaning import clean_sql
from terrace.operators.metrics import by_revenue, group_metrics_sql
from terrace.plans.full_refresh import refresh_layers
from terrace.plans.layers import BRONZE, GOLD, layer_ddl
from terrace.plans.sql_run import refresh_layers_in_sql
from terrace.schemas import TRIPS_WITHOUT_TIME
from terrace.sources.named import read_stamped
from terrace.tables.ddl import execute_ddl
from terrace.tables.writers import write_bronze


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layer tables from DDL, load bronze, rerun the DDL, and return each table's column metadata."""
    store = create_store(spark)
    trips = load(spark, data_dir)
    execute_ddl(store, *layer_ddl(trips.schema))
    write_bronze(read_stamped(spark, trips, run_time(1)), store.table(BRONZE))
    execute_ddl(store, *layer_ddl(trips.schema))

    def describe_table(table_name: str) -> DataFrame:
        df = store.read(table_name)
        column_metadata = (
            struct(
                *map(
                    lit,
                    (
                        field.name,
                        ordinal,
                        field.dataType.simpleString(),
                        field.nullable,
                    ),
                )
            )
            for ordinal, field in enumerate(df.schema, start=1)
        )
        return df.select(count("*").alias("table_rows")).select(
            lit(table_name).alias("layer"),
            inline(array(*column_metadata)).alias(
                "column_name", "ordinal", "data_type", "is_nullable"
            ),
            "table_rows",
        )

    return reduce(DataFrame.union, map(describe_table, store.names()))


def silver_clean_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a temp view of the booked trips with Spark SQL, preserving the source columns."""
    return _query_temp_view(load(spark, data_dir, "booked_trips"), clean_sql)


def gold_metrics_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview zone metrics for the booked trips with Spark SQL over temp views, without writing any tables."""
    return _query_temp_view(
        silver_clean_sql(spark, data_dir),
        lambda view: group_metrics_sql(view, TRIPS_WITHOUT_TIME),
    )


def medallion_sql_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate bronze, silver and gold with Spark SQL, and return gold sorted by revenue."""
    store = create_store(spark)
    refresh_layers_in_sql(load(spark, data_dir), store, run_time(1))
    return by_revenue(store.read(GOLD))


# Example ad hoc query: each vendor's share of the trips in each zone.
VENDOR_SHARES = """
    WITH by_vendor AS (SELECT pickup_zip, vendor_id, count(*) AS vendor_trips FROM silver GROUP BY ALL)
    SELECT pickup_zip, vendor_id, vendor_trips, total_trips AS zone_trips, vendor_trips / total_trips AS vendor_share
    FROM by_vendor JOIN gold USING (pickup_zip)"""


def run_user_sql(
    spark: SparkSession, data_dir: str, query: str = VENDOR_SHARES
) -> DataFrame:
    """Build the layers and run any SQL query over ``bronze``, ``silver``, ``gold`` and ``reporting``."""
    store = create_store(spark)
    refresh_layers(load(spark, data_dir), store, run_time(1))
    return store.sql(query)


def _query_temp_view(rows: DataFrame, build_query: Callable[[str], str]) -> DataFrame:
    spark = rows.sparkSession
    view = f"trips_{uuid.uuid4().hex}"
    rows.createTempView(view)
    try:
        return spark.sql(build_query(view))
    finally:
        spark.catalog.dropTempView(view)
