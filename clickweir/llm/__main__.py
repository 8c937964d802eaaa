"""Apply a corpus operator to the tables in a data folder and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickweir.llm import reports
from clickweir.session import build_session, short_lived_tables

REPORTS = [
    reports.page_texts,
    reports.token_digests,
    reports.document_lengths,
    reports.toxicity_scores,
    reports.license_findings,
    reports.duplicate_groups,
    reports.similar_documents,
    reports.similar_embeddings,
    reports.document_shards,
    reports.packed_documents,
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m clickweir.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        summary = inspect.getdoc(report).partition("\n")[0]
        command = commands.add_parser(
            report.__name__.replace("_", "-"), help=summary, description=summary
        )
        command.add_argument(
            "--data", required=True, help="the data folder that holds the input tables"
        )
        command.add_argument("--output", required=True, help="a new folder to write to")
        command.set_defaults(report=report)
    args = parser.parse_args(argv)
    with short_lived_tables():
        args.report(
            spark or build_session(f"clickweir {args.report.__name__}"), args.data
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
