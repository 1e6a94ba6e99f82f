"""Capture executed plans and task metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class SparkEventLog:
    events: list[dict] = field(default_factory=list)

    def nodes(self) -> list[dict]:
        """Return the operators in each query's final physical plan."""
        plans = {
            e["executionId"]: e["sparkPlanInfo"]
            for e in self.events
            if "sparkPlanInfo" in e
        }
        nodes = list(plans.values())
        for node in nodes:
            if node["nodeName"] != "ReusedExchange":
                nodes.extend(node["children"])
        return nodes

    def scans_of(self, table: str) -> list[dict]:
        return [
            node
            for node in self.nodes()
            if table in node["metadata"].get("Location", "")
        ]

    def rows_scanned(self, table: str, column: str) -> int:
        """Count the rows output by scans of ``table`` whose read schema includes ``column``."""
        accumulator_ids = {
            metric["accumulatorId"]
            for scan in self.scans_of(table)
            if column in scan["metadata"]["ReadSchema"]
            for metric in scan["metrics"]
            if metric["name"] == "number of output rows"
        }
        updates = (
            update
            for task in self._tasks()
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def shuffles(self) -> int:
        return sum(node["nodeName"] == "Exchange" for node in self.nodes())

    def shuffled_bytes(self) -> int:
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in self._tasks()
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)

    def shuffled_rows(self, n_partitions: int) -> list[list[int]]:
        """Return the shuffle read row count per task for each join, sort or aggregation.

        The branches of a union run in one stage, each with ``n_partitions`` tasks of its own.
        """
        reads_by_branch = defaultdict(list)
        for task in self._tasks():
            records_read = task["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            reads_by_branch[
                task["Stage ID"], task["Task Info"]["Partition ID"] // n_partitions
            ].append(records_read)
        return list(reads_by_branch.values())

    def _tasks(self) -> list[dict]:
        return [event for event in self.events if "Task Metrics" in event]


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[SparkEventLog]:
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid4().hex
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    event_log = SparkEventLog()
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield event_log
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open(encoding="utf-8") as log_file:
        event_log.events.extend(map(json.loads, log_file))
