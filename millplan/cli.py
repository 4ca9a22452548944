"""Command-line interface: ``python -m millplan JOB SOURCE --output FOLDER``.

Each job's options are generated from its function signature.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from millplan.catalog import get_all_jobs
from millplan.job import InputError, Job
from millplan.plans.publishing import REPORT_FORMATS
from millplan.plans.rules import RULES
from millplan.session import get_session
from millplan.storage.scratch import save_table

EXIT_BAD_INPUT = 1

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}
_CHOICES = {"rule": list(RULES), "report_format": list(REPORT_FORMATS)}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job and return the exit code, which is nonzero if its inputs or output folder are invalid."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    save_result = options.pop("save_result")
    rows_to_show = options.pop("show")
    job_fn, output = jobs[name], options["output"]
    if not _writes_own_output(job_fn):
        save_result = options.pop("output") is not None

    logging.basicConfig(format="%(message)s")
    logging.getLogger("millplan").setLevel(logging.INFO)
    try:
        result = job_fn(get_session(f"millplan {name}"), **options)
    except (InputError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_INPUT

    if save_result:
        result = save_table(result, f"{output}/results", name)
    if rows_to_show:
        result.show(rows_to_show)
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all planning jobs."""
    parser = argparse.ArgumentParser(
        prog="millplan", description="Material requirements planning on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    # Defaults for interactive use: run as of now, write an Excel report and fail on missing inputs.
    defaults = {
        "run_at": datetime.now().replace(microsecond=0),
        "report_format": "xlsx",
        "fail_if_invalid": True,
    }

    for name, job_fn in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="the folder with the export tables or workbooks"
        )
        subparser.add_argument(
            "--output",
            required=_writes_own_output(job_fn),
            help="the folder to store results in",
        )
        subparser.add_argument(
            "--save-result",
            action="store_true",
            help="also store the rows that the job returns",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many of those rows to print",
        )
        for parameter in inspect.signature(job_fn).parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                _add_option(
                    subparser,
                    parameter,
                    defaults.get(parameter.name, parameter.default),
                )
    return parser


def _writes_own_output(job_fn: Job) -> bool:
    return "output" in inspect.signature(job_fn).parameters


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, default: object
) -> None:
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_list = typing.get_origin(parameter.annotation) is tuple
        kwargs = {
            "type": _PARSERS.get(value_type, value_type),
            "nargs": "*" if is_list else None,
            "choices": _CHOICES.get(parameter.name),
        }
    flag = f"--{parameter.name.replace('_', '-')}"
    subparser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)
