"""Run any job from the command line: ``python -m twinclock JOB DATA_DIR --out OUT_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame

from twinclock.columns import CLOCKS
from twinclock.maintenance import jobs as maintenance
from twinclock.models import jobs as models
from twinclock.plans import catalog
from twinclock.plans import jobs as plans
from twinclock.reports import jobs as reports
from twinclock.session import build_session
from twinclock.settings import DEFAULT_SETTINGS, SECOND, Period, Settings, instant
from twinclock.streaming import jobs as streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    return {
        name: job
        for module in (plans, maintenance, reports, models, streaming)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


class _ReadPeriod(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            self.keep(namespace, Period.between(*values))
        except ValueError as error:
            parser.error(f"{option_string}: {error}")

    def keep(self, namespace: argparse.Namespace, period: Period) -> None:
        setattr(namespace, self.dest, period)


class _AddPeriod(_ReadPeriod):
    def keep(self, namespace: argparse.Namespace, period: Period) -> None:
        vars(namespace).setdefault(self.dest, []).append(period)


def _seconds(text: str) -> int:
    return round(float(text) * SECOND)


_PERIOD_ARG = {"nargs": 2, "metavar": ("FROM", "UNTIL"), "action": _ReadPeriod}
_INSTANT_ARG = {"type": instant, "metavar": "TIME"}
_DURATION_ARG = {"type": _seconds, "metavar": "SECONDS"}

# One flag per Settings field and per job-specific parameter.
_FLAGS = {
    "session": {**_PERIOD_ARG, "help": "event times that the per-stream jobs cover"},
    "matching": {
        **_PERIOD_ARG,
        "help": "event times that are matched across exchanges",
    },
    "regime_cut": {**_INSTANT_ARG, "help": "start of the high regime"},
    "chunk": {**_DURATION_ARG, "help": "length of a matching chunk"},
    "metric": {"help": "metric that is matched across exchanges"},
    "persistent_length": {"type": int, "help": "fewest messages of a persistent run"},
    "freshness_factor": {
        "type": float,
        "help": "age limit of a partner, in median gaps",
    },
    "stall_lag": {**_DURATION_ARG, "help": "shortest lag that counts as a stall"},
    "holdout_from": {**_INSTANT_ARG, "help": "end of the training data"},
    "rebuild": {
        "action": "store_true",
        "help": "also rebuild the tables that are finished",
    },
    "clock": {"choices": list(CLOCKS), "help": "clock of the match table"},
    "period": {**_PERIOD_ARG, "required": True, "help": "event times to rebuild"},
    "ranges": {
        **_PERIOD_ARG,
        "action": _AddPeriod,
        "help": "event times to add; may be repeated",
    },
    "batch_cuts": {
        **_INSTANT_ARG,
        "nargs": "*",
        "help": "times of delivery that start a new batch",
    },
    "rewrite": {
        "action": argparse.BooleanOptionalAction,
        "help": "write finished tables anew",
    },
    "chunks_per_step": {
        "type": int,
        "help": "chunks to match between records of progress",
    },
    "file_rows": {"type": int, "help": "rows that a compacted file is to hold"},
    "buckets": {
        "type": int,
        "help": "number of buckets, and so of tasks that join them",
    },
    "batches": {"type": int, "help": "number of batches to replay the tables in"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twinclock", epilog="Times are ISO 8601, by default UTC."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--out", dest="out_dir", help="folder of the stored tables"
        )
        subparser.add_argument(
            "--export", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--given",
            nargs=2,
            action="append",
            metavar=("TABLE", "SOURCE"),
            help="take a derived table from a Parquet path or a table name; may be repeated",
        )
        subparser.add_argument(
            "--window",
            **_PERIOD_ARG,
            help="event times to read where a job is defined over all ticks",
        )
        job_flags = [
            flag for flag in inspect.signature(job).parameters if flag in _FLAGS
        ]
        for flag in [*job_flags, *[field.name for field in fields(Settings)]]:
            option = f"--{flag.replace('_', '-')}"
            subparser.add_argument(option, default=argparse.SUPPRESS, **_FLAGS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    table_names = {
        table.name
        for table in vars(catalog).values()
        if isinstance(table, catalog.DerivedTable)
    }
    if unknown_tables := dict(args["given"] or ()).keys() - table_names:
        parser.error(
            f"--given: no derived table is called {', '.join(sorted(unknown_tables))}"
        )
    job = args.pop("job")
    export_path = args.pop("export")
    overridden_fields = [field.name for field in fields(Settings) if field.name in args]
    settings = replace(
        DEFAULT_SETTINGS, **{name: args.pop(name) for name in overridden_fields}
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("twinclock").setLevel(logging.INFO)
    result = job(build_session(), settings=settings, **args)
    if export_path:
        result.write.parquet(export_path)
    else:
        result.show(truncate=False)
