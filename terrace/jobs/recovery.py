"""Failure recovery job that injects faults into scheduled runs, restarts them, and counts rows in every layer."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from terrace.jobs.common import cumulative_deliveries, load, create_store, run_time
from terrace.plans.incremental_run import update_layers
from terrace.plans.layers import BRONZE, GOLD, REPORTING, SILVER
from terrace.tables.store import Store
from terrace.tables.table import Table
from terrace.tables.versions import CommitMetadata, Version


class RunStoppedError(RuntimeError):
    """Raised when an injected fault aborts a run."""


class FailAfterWriteTable(Table):
    """A table that fails the run immediately after a write is committed."""

    def publish(
        self, state: Version, operation: str, notes: CommitMetadata | None = None
    ) -> Version:
        super().publish(state, operation, notes)
        raise RunStoppedError(f"stopped after writing {self.name}")


class FailDuringWriteTable(Table):
    """A table that fails the run after data files are written but before they are committed."""

    def publish(
        self, state: Version, operation: str, notes: CommitMetadata | None = None
    ) -> Version:
        raise RunStoppedError(f"stopped while writing {self.name}")


class FaultInjectingStore(Store):
    """A view of a store that injects a failure into writes to one table."""

    def __init__(self, store: Store, name: str, failing_table_cls: type[Table]):
        super().__init__(store.spark, store.root)
        self._stopping = failing_table_cls(store.spark, store.table(name).path)

    def table(self, name: str) -> Table:
        return self._stopping if name == self._stopping.name else super().table(name)


def medallion_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart runs after injected failures, and return each layer's counts after every run.

    Run 2 fails between bronze and silver, and run 3 fails while writing gold.
    """
    root = create_store(spark).root
    faults_by_run = {2: (BRONZE, FailAfterWriteTable), 3: (GOLD, FailDuringWriteTable)}
    layer_counts = []
    for run_number, source in cumulative_deliveries(load(spark, data_dir)).items():
        if run_number in faults_by_run:
            with suppress(RunStoppedError):
                update_layers(
                    source,
                    FaultInjectingStore(Store(spark, root), *faults_by_run[run_number]),
                    run_time(run_number),
                    keys=(),
                )
        store = Store(spark, root)
        update_layers(source, store, run_time(run_number), keys=())
        layer_counts.extend(
            _count_layer(store, layer, run_number)
            for layer in (BRONZE, SILVER, GOLD, REPORTING)
        )
    return reduce(DataFrame.union, layer_counts)


def _count_layer(store: Store, layer: str, run_number: int) -> DataFrame:
    trip_count = (
        count("*") if layer in (BRONZE, SILVER) else zeroifnull(F.sum("total_trips"))
    )
    return store.read(layer).select(
        lit(run_number).alias("run_number"),
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        trip_count.alias("trip_count"),
    )
