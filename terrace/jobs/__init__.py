"""Built-in jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The jobs run the library on one quarter of taxi history, with fixed run times so that results are
comparable. Each writes to a new store under ``spark.checkpoint.dir``. Every job module has a matching
``*_sql`` module with independent DuckDB reference queries that give the expected results for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs import (
    analysis,
    catalog,
    incremental,
    ingestion,
    layers,
    merges,
    quality,
    recovery,
    reporting,
    statements,
    streams,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(layers, recovery, statements, catalog, ingestion, quality),
    *(incremental, merges, upkeep, reporting, streams, analysis),
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. A job is any public function defined in one of ``_MODULES``."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
