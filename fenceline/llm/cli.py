"""Apply a corpus operator, with its production settings, to a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fenceline.llm import queries
from fenceline.runtime.scratch import scratch_scope
from fenceline.runtime.session import build_session

JOBS = (
    queries.token_counts,
    queries.near_duplicates,
    queries.exact_top_matches,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.license_scan,
    queries.source_mix,
    queries.approximate_neighbours,
    queries.toxicity_grades,
    queries.archive_round_trip,
)

# Optional job parameters and their help text.
_OPTIONS = {
    "tokenizer_dir": "the folder of the tokenizer files, if not that of TOKENIZER_DIR",
    "folder": "keep the archives in this new folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in a new Spark session."""
    args = parse_arguments(argv)
    run(build_session(args.master), args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job, write or show its result, then clean up its intermediate tables."""
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    with scratch_scope(spark):
        result = args.job(spark, args.data_dir, **options)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=60)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("data_dir", help="the folder of the corpus tables")
    common_parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    common_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to show"
    )
    common_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    parser = argparse.ArgumentParser(prog="fenceline.llm", description=__doc__)
    commands = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        command = commands.add_parser(
            job.__name__,
            parents=[common_parser],
            help=job.__doc__,
            description=job.__doc__,
        )
        command.set_defaults(job=job)
        for name in inspect.signature(job).parameters.keys() & _OPTIONS:
            command.add_argument(f"--{name.replace('_', '-')}", help=_OPTIONS[name])
    return parser.parse_args(argv)
