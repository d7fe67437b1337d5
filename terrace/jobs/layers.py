"""Jobs that build individual medallion layers or run the pipeline from source to reporting."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from terrace.jobs.common import (
    split_deliveries,
    cumulative_deliveries,
    add_literal_columns,
    load,
    create_store,
    run_time,
)
from terrace.operators.cleaning import clean
from terrace.operators.expectations import DROP, TRIP_EXPECTATIONS, Expectation
from terrace.operators.metrics import by_revenue, group_metrics
from terrace.operators.ranking import with_descending_rank
from terrace.plans.corrections import merge_batch_into_layers
from terrace.plans.datasets import Dataset, refresh_datasets
from terrace.plans.full_refresh import refresh_layers
from terrace.plans.incremental_run import update_layers, update_silver
from terrace.plans.layers import BRONZE, GOLD, REPORTING, SILVER
from terrace.schemas import TRIP_KEY, TRIPS_BY_ARRIVAL, Fact
from terrace.sources.named import read_stamped
from terrace.tables.writers import write_bronze, write_gold


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each raw delivery to bronze, using its run time as the ingestion timestamp."""
    bronze = create_store(spark).table(BRONZE)
    for run_number, batch in split_deliveries(load(spark, data_dir)).items():
        write_bronze(
            read_stamped(spark, batch, run_time(run_number)), bronze, keys=TRIP_KEY
        )
    return bronze.read()


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze into silver one day after ingestion, recording expectation metrics."""
    store = create_store(spark)
    write_bronze(
        read_stamped(spark, load(spark, data_dir), run_time(1)), store.table(BRONZE)
    )
    update_silver(store, run_time(2))
    return store.read(SILVER)


def gold_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip counts, revenue and averages per pickup zone to gold, and return the zones ranked by revenue."""
    gold = create_store(spark).table(GOLD)
    write_gold(group_metrics(clean(load(spark, data_dir)), TRIPS_BY_ARRIVAL), gold)
    return by_revenue(
        with_descending_rank(gold.read(), "total_revenue", "revenue_rank")
    )


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of all four layers, and return the reporting table."""
    store = create_store(spark)
    refresh_layers(load(spark, data_dir), store, run_time(1))
    return store.read(REPORTING)


def medallion_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental pipeline after each delivery and again with no new data, and return the reporting table."""
    store = create_store(spark)
    trips = load(spark, data_dir)
    for run_number, source in {**cumulative_deliveries(trips), 4: trips}.items():
        update_layers(source, store, run_time(run_number), keys=TRIP_KEY)
    return store.read(REPORTING)


def medallion_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trips into the layers, then their corrections one day later, and return the reporting table."""
    store = create_store(spark)
    for run_number, table_name in enumerate(("raw_trips", "trip_corrections"), start=1):
        batch = load(spark, data_dir, table_name)
        merge_batch_into_layers(
            batch,
            store,
            run_time(run_number),
            keys=TRIP_KEY,
            progress={"batch": run_number},
        )
    return store.read(REPORTING)


ORDER_LINES = Fact(
    group=("l_suppkey",),
    amount="l_extendedprice",
    quantity="l_quantity",
    ratio="unit_price",
    time="l_shipdate",
    count="total_lines",
    avg_amount="avg_price",
    avg_ratio="avg_unit_price",
    avg_quantity="avg_quantity",
    latest="last_shipped",
)

ORDER_LINE_EXPECTATIONS = (
    Expectation("valid_price", "l_extendedprice > 0"),
    Expectation("valid_quantity", "l_quantity > 0"),
    Expectation("has_supplier", "l_suppkey IS NOT NULL", DROP),
)


def generic_layers_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same medallion pipeline on order lines, and return the gold metrics per supplier."""
    store = create_store(spark)
    refresh_layers(
        load(spark, data_dir, "lineitem"),
        store,
        run_time(1),
        ORDER_LINES,
        ORDER_LINE_EXPECTATIONS,
    )
    return store.read(GOLD)


def refresh_dependent_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five datasets, rerun with stricter silver expectations, and report which tables were rebuilt."""
    store = create_store(spark)
    trips = load(spark, data_dir)
    silver = Dataset(SILVER, (BRONZE,), clean)
    other_datasets = [
        Dataset(REPORTING, (GOLD,), lambda gold_df: gold_df),
        Dataset(
            GOLD,
            (SILVER,),
            lambda silver_df: group_metrics(silver_df, TRIPS_BY_ARRIVAL),
        ),
        Dataset(
            "vendor_counts",
            (BRONZE,),
            lambda bronze_df: bronze_df.groupBy("vendor_id").count(),
        ),
        Dataset(BRONZE, (), lambda: trips),
    ]
    refresh_datasets(store, [silver, *other_datasets], notes={"run": 1})
    initial_versions = {
        table_name: store.table(table_name).current() for table_name in store.names()
    }
    strict_silver = replace(
        silver, expectations=[rule for rule in TRIP_EXPECTATIONS if rule.action == DROP]
    )
    refresh_datasets(
        store, [strict_silver, *other_datasets], changed=[SILVER], notes={"run": 2}
    )

    def compare_row_counts(table_name: str) -> DataFrame:
        table = store.table(table_name)
        snapshots = add_literal_columns(
            table.read(initial_versions[table_name]), is_before=True
        ).union(add_literal_columns(table.read(), is_before=False))
        return snapshots.select(
            lit(table_name).alias("dataset"),
            lit(table.current().notes["run"]).alias("built_in_run"),
            count_if("is_before").alias("rows_before"),
            count_if(~col("is_before")).alias("rows_after"),
        )

    return reduce(DataFrame.union, map(compare_row_counts, initial_versions))
