"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace

from plumecast.catalog import JOBS
from plumecast.models.algorithms import Algorithm
from plumecast.models.registry import NoProductionModelError
from plumecast.operators.gates import ColumnRule
from plumecast.plans.ingestion import import_logger_folder
from plumecast.session import start_session
from plumecast.sources.store import FILE_OPTIONS, MissingTableError

log = logging.getLogger(__name__)

OPTION_TYPES = {
    bool: {"action": "store_true"},
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    tuple[str, ...]: {"nargs": "+"},
    Sequence[ColumnRule]: {
        "type": lambda text: [ColumnRule(**rule) for rule in json.loads(text)],
        "help": 'a JSON list like [{"code": "frost", "hard": false, "offences": {"temp_c": "count_if(temp_c < 0)"}}]',
    },
    # Forecasters are code, so they can only be passed through the Python API.
    Sequence[Algorithm]: {"help": argparse.SUPPRESS, "choices": ()},
    tuple[int, ...]: {"type": int, "nargs": "+"},
    tuple[int, ...] | None: {"type": int, "nargs": "+"},
}


def _make_settings_parser(defaults: object) -> Callable[[str], object]:
    def json_object(text: str) -> object:
        return replace(defaults, **json.loads(text))

    return json_object


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is inspect.Parameter.empty:
            subparser.add_argument(parameter.name)
        elif is_dataclass(default):
            help_text = (
                f"a JSON object that overrides any of {json.dumps(asdict(default))}"
            )
            subparser.add_argument(
                option,
                default=default,
                type=_make_settings_parser(default),
                help=help_text,
            )
        else:
            subparser.add_argument(
                option, default=default, **OPTION_TYPES[parameter.annotation]
            )
    subparser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plumecast", description="Run a job on the tables in a folder."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print this many rows of the result",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to this new folder"
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="the format to save in",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (import_logger_folder, *JOBS.values()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 if it rejected its input or stopped before its last stage."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plumecast").setLevel(logging.INFO)
    spark = start_session(args.master)
    param_names = list(inspect.signature(args.job).parameters)[1:]
    try:
        result = args.job(spark, **{name: getattr(args, name) for name in param_names})
    except (MissingTableError, NoProductionModelError, ValueError) as error:
        log.error("%s", error)
        return 1
    if args.save:
        result.write.save(args.save, args.format, **FILE_OPTIONS)
        result = spark.read.load(args.save, args.format, result.schema, **FILE_OPTIONS)
    result.show(args.show, truncate=False)
    return int(
        "stopped_at" in result.columns and result.first()["stopped_at"] is not None
    )
