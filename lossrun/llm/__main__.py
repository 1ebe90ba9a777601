"""Command-line interface for running a corpus operator on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lossrun.llm import queries
from lossrun.session import build_session

COMMANDS = (
    queries.archived_pages,
    queries.main_texts,
    queries.license_scan,
    queries.toxicity_scores,
    queries.shingle_duplicates,
    queries.embedding_duplicates,
    queries.nearest_vectors,
    queries.pseudonymised_texts,
    queries.source_mix,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``."""
    parser = argparse.ArgumentParser(prog="python -m lossrun.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for query in COMMANDS:
        command = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        command.add_argument("data", help="folder of corpus tables")
        command.add_argument(
            "--output", help="new folder for the result, instead of a preview"
        )
        command.set_defaults(query=query)
    options = parser.parse_args(argv)

    result = options.query(
        SparkSession.getActiveSession() or build_session(), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
