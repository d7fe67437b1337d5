"""Jobs that write, export, compact and backfill tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from terrace.functions.utc import utc_month
from terrace.jobs.common import (
    MARCH,
    split_deliveries,
    add_literal_columns,
    load,
    create_store,
    write_partitioned,
)
from terrace.operators.cleaning import filter_valid_rows
from terrace.plans.corrections import backfill_days, with_pickup_date
from terrace.plans.layers import BRONZE, SILVER
from terrace.sources.replay import split_by_time, repartition_by_day
from terrace.tables.definition import DEFAULT_FILE_BYTES
from terrace.tables.writers import (
    TableExistsError,
    export_table,
    write_bronze,
    write_table,
)

_log = logging.getLogger(__name__)


def table_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write open orders in each save mode to a table of finished orders and to a new table; return row counts."""
    store = create_store(spark)
    orders = load(spark, data_dir, "orders")
    is_finished = col("o_orderstatus").eqNullSafe("F")

    def try_write(mode: str, target_exists: bool) -> DataFrame:
        table = store.table(f"{mode}_{target_exists}")
        write_rejected = False
        if target_exists:
            write_table(orders.where(is_finished), table)
        try:
            write_table(orders.where(~is_finished), table, mode)
        except TableExistsError:
            write_rejected = True
        return table.read().select(
            lit(mode).alias("write_mode"),
            lit(target_exists).alias("target_existed"),
            lit(write_rejected).alias("refused"),
            count_if(is_finished).alias("old_rows"),
            count_if(~is_finished).alias("new_rows"),
        )

    modes = ("append", "overwrite", "ignore", "error")
    return reduce(
        DataFrame.union,
        (try_write(mode, exists) for mode in modes for exists in (True, False)),
    )


def silver_export_by_month_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid trips partitioned by month and vendor, and read the export back."""
    target_table = create_store(spark).table("silver_export")
    trips = filter_valid_rows(load(spark, data_dir)).withColumn(
        "pickup_month", utc_month("pickup_datetime")
    )
    export_table(trips, target_table, ["pickup_month", "vendor_id"])
    return target_table.read()


def compact_table(
    spark: SparkSession, data_dir: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Load bronze with separate files per arrival date, then compact them to a target size of ``file_bytes``."""
    bronze = create_store(spark).table(BRONZE)
    for delivery_df in split_deliveries(load(spark, data_dir)).values():
        write_bronze(repartition_by_day(delivery_df), bronze)
    report = bronze.compact(file_bytes)
    _log.info("compacted %s: %s", bronze.path, report)
    return bronze.read()


def backfill_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill February 15 through March 7 in a silver table that was loaded at the end of February."""
    silver = create_store(spark).table(SILVER)
    trips = filter_valid_rows(load(spark, data_dir))
    initial_df = add_literal_columns(
        with_pickup_date(split_by_time(trips, [MARCH])[0]), backfilled=False
    )
    write_partitioned(silver, initial_df, "pickup_date")
    backfill_days(
        silver,
        add_literal_columns(trips, backfilled=True),
        date(2025, 2, 15),
        date(2025, 3, 7),
    )
    return silver.read()
