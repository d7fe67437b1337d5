"""Medallion (bronze, silver, gold, reporting) tables on plain PySpark and Parquet.

This module exports the commonly used API. Import models and specialized streams and operators
from their own modules.
"""

from terrace.operators.cleaning import clean, clean_sql, to_silver
from terrace.operators.dedup import keep_latest
from terrace.operators.expectations import Expectation
from terrace.operators.metrics import by_revenue, group_metrics, group_metrics_sql
from terrace.operators.profiling import latest_timestamp
from terrace.plans.corrections import merge_batch_into_layers
from terrace.plans.datasets import Dataset, refresh_datasets
from terrace.plans.full_refresh import refresh_layers
from terrace.plans.history import update_history
from terrace.plans.incremental_run import update_layers
from terrace.plans.landed_files import update_layers_from_files
from terrace.plans.layers import create_layers, layer_ddl
from terrace.plans.loads import load_new_rows, load_with_lookback, newer_than_target
from terrace.plans.run_log import expectation_history
from terrace.schemas import Fact
from terrace.session import build_session
from terrace.sources.named import read_source, read_stamped
from terrace.streaming.layers import stream_layers
from terrace.streaming.runner import file_stream
from terrace.tables.catalog import CatalogSchema, CatalogTable
from terrace.tables.ddl import execute_ddl
from terrace.tables.definition import Definition
from terrace.tables.merge import insert_missing, upsert
from terrace.tables.store import Store
from terrace.tables.table import Table
from terrace.tables.writers import (
    append_deduplicated,
    export_table,
    write_bronze,
    write_gold,
    write_reporting,
    write_silver,
    write_table,
)

__all__ = [
    "CatalogSchema",
    "CatalogTable",
    "Dataset",
    "Definition",
    "Expectation",
    "Fact",
    "Store",
    "Table",
    "append_deduplicated",
    "build_session",
    "by_revenue",
    "clean",
    "clean_sql",
    "create_layers",
    "execute_ddl",
    "expectation_history",
    "export_table",
    "file_stream",
    "group_metrics",
    "group_metrics_sql",
    "insert_missing",
    "keep_latest",
    "latest_timestamp",
    "layer_ddl",
    "load_new_rows",
    "load_with_lookback",
    "merge_batch_into_layers",
    "newer_than_target",
    "read_source",
    "read_stamped",
    "refresh_datasets",
    "refresh_layers",
    "stream_layers",
    "to_silver",
    "update_history",
    "update_layers",
    "update_layers_from_files",
    "upsert",
    "write_bronze",
    "write_gold",
    "write_reporting",
    "write_silver",
    "write_table",
]
