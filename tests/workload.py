"""Collect per-task shuffle metrics from a Spark event log scoped to a block of test code."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Shuffle read and write metrics for a single Spark task."""

    rows_read: int
    rows_written: int
    bytes_written: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Record shuffle metrics for the tasks run inside the ``with`` block.

    The yielded list is populated only after the block exits. The event log is written to ``folder``.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "tasks").open() as event_log:
        for metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in event_log)
        ):
            rows_read, writes = (
                metrics["Shuffle Read Metrics"]["Total Records Read"],
                metrics["Shuffle Write Metrics"],
            )
            tasks.append(
                Task(
                    rows_read,
                    writes["Shuffle Records Written"],
                    writes["Shuffle Bytes Written"],
                )
            )
