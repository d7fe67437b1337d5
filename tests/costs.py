"""Collect shuffle and memory metrics for the Spark jobs in a code block, using a dedicated event log."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class Costs:
    shuffled_bytes: int = 0
    most_task_memory: int = 0


@contextmanager
def costs_of(spark):
    """Yield a ``Costs`` object that is populated from task metrics when the block exits."""
    costs = Costs()
    with tempfile.TemporaryDirectory() as folder:
        with _event_log(spark, Path(folder)):
            yield costs
        for line in Path(folder, "events").read_text().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                costs.shuffled_bytes += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                costs.most_task_memory = max(
                    costs.most_task_memory, metrics["Peak Execution Memory"]
                )


def wide_rows(spark, start, end, step=1, load=0):
    """Generate rows spanning four days, each with a 1,024-character payload that resists shuffle compression."""
    hashes_sql = ", ".join(
        f"sha2(concat(id, '/{load}/{part}'), 512)" for part in range(8)
    )
    columns = (
        "timestamp_seconds(id div 7 % 4 * 86400) AS at",
        f"concat({hashes_sql}) AS text",
        f"{load} AS load",
    )
    return spark.range(start, end, step, 4).selectExpr("id", *columns)


@contextmanager
def _event_log(spark, folder):
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
