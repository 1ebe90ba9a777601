"""Running the stages of a job in order, so that it stops at a failure and can be resumed."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.scale.concurrency import run_concurrently
from lossrun.sources.filesystem import SharedPath, find_last_sequence_number
from lossrun.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

# A stage is a named function that stores tables in the output folder and returns their names.
Stage = Callable[[OutputFolder], Sequence[str]]


class StageFailed(RuntimeError):
    """A run stopped at ``stage``; the original error is its cause."""

    def __init__(self, stage: str, run_id: str):
        super().__init__(f"stage {stage} failed; resume with the run id {run_id}")
        self.stage = stage


def run_stages(
    plan: Sequence[Sequence[Stage]],
    output: OutputFolder,
    run_id: str | None = None,
    inputs: Sequence[object] = (),
) -> None:
    """Run groups of independent stages in turn, then verify that all their tables exist.

    After a failure no further stage is started. Each finished stage leaves a marker. Those stages
    are skipped only by the folder's very next run, and only if it has the same ``run_id`` and the
    same ``inputs``: tables, compared by content, and settings. Any other run starts afresh.
    """
    run_id = run_id or uuid.uuid4().hex
    identity = {"run_id": run_id, "inputs": [_fingerprint(each) for each in inputs]}

    def record(number: int, name: str = "_started") -> SharedPath:
        return SharedPath(output.spark, output.path(f"_runs/{number}/{name}.json"))

    number = find_last_sequence_number(record)
    if (
        not number
        or record(number, "_finished").exists()
        or record(number).read_json() != identity
    ):
        number += 1
        record(number).create_json(identity)

    def run(stage: Stage) -> Sequence[str]:
        marker = record(number, stage.__name__)
        if marker.exists():
            log.info("run %s: %s had finished already", run_id, stage.__name__)
            return marker.read_json()
        try:
            tables = stage(output)
        except Exception as error:
            raise StageFailed(stage.__name__, run_id) from error
        marker.create_json(list(tables))
        log.info("run %s: %s finished", run_id, stage.__name__)
        return tables

    written = {}
    for group in plan:
        written |= run_concurrently(
            output.spark, {stage: partial(run, stage) for stage in group}
        )
    output.require(table for tables in written.values() for table in tables)
    record(number, "_finished").create_json(identity)


def _fingerprint(source: object) -> str:
    if not isinstance(source, DataFrame):
        return repr(source)
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    return "{} rows, checksum {}".format(
        *source.agg(F.count("*"), F.sum(row_hash)).first()
    )
