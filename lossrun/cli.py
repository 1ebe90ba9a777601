"""Command-line interface for running batch jobs, streaming jobs and predefined queries."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lossrun import queries
from lossrun.functions.dates import DEFAULT_AS_OF
from lossrun.operators import measures
from lossrun.operators.star import FACT_TABLE
from lossrun.plans import batch, lists, star, triage
from lossrun.session import build_session
from lossrun.sources.files import FORMATS, read_raw_text
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_claims, read_table, stream_table
from lossrun.streaming import registration, screening, totals

Query = Callable[[SparkSession, str], DataFrame]


def get_available_queries() -> dict[str, Query]:
    """Return the public functions of ``lossrun.queries``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if func.__module__ == module.name and not name.startswith("_"):
                    queries_by_name[name] = func
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_available_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lossrun").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = options.run(spark, options)
    if result is not None:
        result.show(options.rows, truncate=40)


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    output = OutputFolder(spark, options.output)
    return batch.full_batch_run(
        options.raw, output, options.format, options.as_of, options.run_id
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    uploads, rows = (
        read_table(spark, options.data, name) for name in ("uploads", "upload_rows")
    )
    output = OutputFolder(spark, options.output)
    return batch.upload_refresh(uploads, rows, output, options.as_of, options.run_id)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = get_available_queries()[options.name](spark, options.data)
    if not options.output:
        return result
    return OutputFolder(spark, options.output).write(
        options.name, result, options.format
    )


def _run_lists(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    output = OutputFolder(spark, options.output)
    if options.search is None:
        return lists.claim_list(output, options.list).orderBy("list_rank")
    return lists.search(output, options.search).orderBy("list_rank")


def _run_triage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    output = OutputFolder(spark, options.output)
    if options.fit_on:
        triage.store_models(read_claims(spark, options.fit_on), output)
    triage.triage_intake(read_raw_text(spark, options.raw, options.format), output)
    return output.read(triage.HELD_CLAIMS)


def _run_drill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    ids = [
        (kind, entity_id)
        for kind in ("customer", "agent")
        for entity_id in getattr(options, kind)
    ]
    entities = spark.createDataFrame(ids, "entity_kind string, entity_id string")
    scored = lists.read_scores(OutputFolder(spark, options.output))
    return measures.drill_through(scored, entities).orderBy(
        "entity_kind", "entity_id", "claim_date"
    )


def _register_in_star(
    feed: DataFrame, ledger: DataFrame, output: OutputFolder, every: str | None
) -> StreamingQuery:
    if FACT_TABLE not in output.warehouse(star.STAR):
        star.load_star_schema(ledger, output)
    return registration.register_claims(feed, output, every)


# Maps each streaming job name to its source table and start function.
STREAMS = {
    "register_claims": ("new_claims", _register_in_star),
    "screen_submissions": ("raw_claims", screening.screen_submissions),
    "anomaly_scores": ("new_claims", screening.score_anomalies),
    "daily_series": ("new_claims", totals.track_daily_series),
    "same_day_alerts": ("new_claims", totals.track_same_day_alerts),
    "customer_totals": ("new_claims", totals.track_customer_totals),
}


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    table, start_query = STREAMS[options.name]
    feed = stream_table(spark, options.data, table)
    ledger = read_claims(spark, options.data)
    start_query(
        feed, ledger, OutputFolder(spark, options.output), options.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lossrun", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made questions")

    batch_cmd = subparsers.add_parser(
        "batch", help="derive every output from a folder of raw claims"
    )
    batch_cmd.add_argument("raw", help="folder of raw claims")
    batch_cmd.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of that folder"
    )
    batch_cmd.set_defaults(run=_run_batch)

    refresh_cmd = subparsers.add_parser(
        "refresh", help="rebuild the dashboard from uploaded sheets"
    )
    refresh_cmd.add_argument(
        "data", help="folder with uploads.parquet and upload_rows.parquet"
    )
    refresh_cmd.set_defaults(run=_run_refresh)

    for command in (batch_cmd, refresh_cmd):
        command.add_argument("output", help="folder for the results")
        command.add_argument(
            "--as-of", type=date.fromisoformat, default=DEFAULT_AS_OF, help="today"
        )
        command.add_argument(
            "--run-id", help="give a stopped run's id to skip its finished stages"
        )

    stream_cmd = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument("data", help="folder with the ledger and the feed")
    stream_cmd.add_argument(
        "output", help="folder for the results and the job's checkpoint"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_cmd.set_defaults(run=_run_stream)

    query_cmd = subparsers.add_parser("query", help="ask one ready-made question")
    query_cmd.add_argument("name", choices=get_available_queries(), metavar="name")
    query_cmd.add_argument("data", help="folder of input tables")
    query_cmd.add_argument(
        "--output", help="folder in which to store the answer under its name"
    )
    query_cmd.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of the answer"
    )
    query_cmd.set_defaults(run=_run_query)

    triage_cmd = subparsers.add_parser(
        "triage", help="hold the suspicious claims of a new batch"
    )
    triage_cmd.add_argument("raw", help="folder of raw claims")
    triage_cmd.add_argument("output", help="folder for the models and the results")
    triage_cmd.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of the claims"
    )
    triage_cmd.add_argument(
        "--fit-on", metavar="DATA", help="first fit the models on this ledger"
    )
    triage_cmd.set_defaults(run=_run_triage)

    claims_cmd = subparsers.add_parser(
        "claims", help="list or search the claims that a batch has scored"
    )
    mode_group = claims_cmd.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--list", choices=lists.LISTS, default="grid", help="a ready-made list"
    )
    mode_group.add_argument("--search", help="part of a name or claim id")
    claims_cmd.set_defaults(run=_run_lists)

    drill_cmd = subparsers.add_parser(
        "drill", help="list the claims of chosen customers and agents"
    )
    drill_cmd.add_argument("--customer", nargs="+", default=[], help="customer ids")
    drill_cmd.add_argument("--agent", nargs="+", default=[], help="agent ids")
    drill_cmd.set_defaults(run=_run_drill)

    for command in (claims_cmd, drill_cmd):
        command.add_argument(
            "output", help="folder with the results of a batch or refresh"
        )

    for command in (
        batch_cmd,
        refresh_cmd,
        query_cmd,
        triage_cmd,
        claims_cmd,
        drill_cmd,
    ):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser
