"""Command-line interface: ``python -m crustline.llm <job> <data_dir> <output_dir>``."""

import argparse
import inspect
from collections.abc import Sequence

from crustline.llm import jobs
from crustline.session import build_session

JOBS = (
    jobs.file_licenses,
    jobs.page_articles,
    jobs.quality_rule_report,
    jobs.quality_scores,
    jobs.near_duplicate_groups,
    jobs.benchmark_overlap,
    jobs.paragraph_token_counts,
    jobs.balanced_shards,
    jobs.packed_sequences,
    jobs.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet to ``<output_dir>/<job>``."""
    parser = argparse.ArgumentParser(
        prog="crustline.llm", description="Text corpus preparation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("data_dir", help="the folder of corpus tables")
        subparser.add_argument("output_dir", help="the folder to store results in")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)

    extra_args = (
        [f"{options.output_dir}/tokens"] if options.job is jobs.token_file_index else []
    )
    result = options.job(build_session(), options.data_dir, *extra_args)
    result.write.parquet(f"{options.output_dir}/{options.job.__name__}")


if __name__ == "__main__":
    main()
