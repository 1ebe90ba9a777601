"""Collect Spark execution metrics for a block of code from a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class StageMetrics:
    """Metrics for one stage, with its job properties (e.g. streaming query ID and batch ID)."""

    properties: dict
    rows_read: int
    rows_written: int
    rows_shuffled: int
    bytes_shuffled: int


@dataclass
class ExecutionMetrics:
    """All stage metrics and physical plans, including those upstream of a checkpoint."""

    stages: list[StageMetrics] = field(default_factory=list)
    plans: list[str] = field(default_factory=list)


METRICS = (
    "input.recordsRead",
    "output.recordsWritten",
    "shuffle.write.recordsWritten",
    "shuffle.write.bytesWritten",
)


@contextmanager
def recorded_work(spark, folder: Path) -> Iterator[ExecutionMetrics]:
    """Record stage metrics and physical plans for the enclosed block.

    The yielded object is populated when the block exits. The event log is written to
    ``folder``, which must not already exist.
    """
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.listenerBus().addToEventLogQueue(listener)
    metrics = ExecutionMetrics()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()

    properties_by_stage = {}
    with (folder / "events").open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                properties_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ]
            elif event["Event"] == "SparkListenerStageCompleted":
                stage = event["Stage Info"]
                accumulators = {
                    acc["Name"]: acc["Value"] for acc in stage["Accumulables"]
                }
                values = (
                    accumulators.get(f"internal.metrics.{name}", 0) for name in METRICS
                )
                metrics.stages.append(
                    StageMetrics(
                        properties_by_stage.get(stage["Stage ID"], {}), *values
                    )
                )
            elif event["Event"].endswith("SQLExecutionStart"):
                metrics.plans.append(event["physicalPlanDescription"])
