"""Run a corpus job from the command line: ``python -m twinclock.llm JOB DATA_DIR RESULT``."""

import argparse
from collections.abc import Sequence

from twinclock.llm import jobs
from twinclock.session import build_session

JOBS = (
    jobs.quality_verdicts,
    jobs.secret_scan,
    jobs.near_duplicates,
    jobs.line_dedup,
    jobs.substring_dedup,
    jobs.benchmark_contamination,
    jobs.token_counts,
    jobs.source_mixture,
    jobs.hilbert_shards,
    jobs.warc_round_trip,
    jobs.main_text,
    jobs.merkle_manifest,
    jobs.conversation_trie,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="twinclock.llm")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("result", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
