"""Run a corpus job from the command line or with spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from callyield.llm import queries
from callyield.session import get_or_create_session

REPORTS = {
    query.__name__: query
    for query in (
        queries.page_articles,
        queries.toxicity_scores,
        queries.personal_data,
        queries.secret_findings,
        queries.exact_duplicates,
        queries.shared_lines,
        queries.simhash_near_duplicates,
        queries.embedding_near_duplicates,
        queries.source_mix,
        queries.packed_pieces,
    )
}


def run_from_command_line(
    jobs: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    description: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Run one of ``jobs`` on a directory of tables and write to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        description=description,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and the others"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](
        get_or_create_session(f"callyield {args.job}"), args.data_dir
    ).write.parquet(args.output)
