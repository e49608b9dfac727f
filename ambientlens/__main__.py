"""Run one job: ``python -m ambientlens <job> <location> [options]``.

Without ``--output`` the result is printed; with it, written as Parquet.  Loading and
streaming jobs keep their tables under ``--state``; given the same folder again, they go on
where they stopped.  An option that the job has no use for is an error.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from .catalog import job, jobs
from .config import START_TIME_COLUMNS, ReportConfig
from .session import build_session


def _list(text: str) -> tuple[str, ...]:
    return tuple(part.strip() for part in text.split(",") if part.strip())


def _numbers(text: str) -> tuple[int, ...]:
    return tuple(map(int, _list(text)))


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ambientlens")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("location", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--state", help="lasting folder of a loading or streaming job")
    parser.add_argument("--start-date", help="first contact date, as 2024-01-31")
    parser.add_argument("--end-date", help="last contact date")
    parser.add_argument("--run-date", help="run date of jobs that publish reports")
    parser.add_argument("--provider-ids", type=_list, help="visit providers, separated by commas")
    parser.add_argument("--encounter-types", type=_numbers, help="encounter type codes, separated by commas")
    parser.add_argument("--visit-types", type=_list, help="visit type ids, separated by commas")
    parser.add_argument("--start-time-column", choices=START_TIME_COLUMNS, help="where hours to close start")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    return parser


def job_options(run: Callable, args: argparse.Namespace) -> dict:
    """The keyword arguments of ``run`` for the given options; raises ``ValueError`` for one it cannot take."""
    known = inspect.signature(run).parameters
    names = ("start_date", "end_date", "run_date", "provider_ids", "encounter_types", "visit_types", "start_time_column")
    given = {name: getattr(args, name) for name in names if getattr(args, name) is not None}
    if args.state is not None:
        given["output"] = args.state
    options = {name: given.pop(name) for name in list(given) if name in known}
    fields = ReportConfig.__dataclass_fields__
    if given and ("cfg" not in known or not given.keys() <= fields.keys()):
        raise ValueError(f"{args.job} does not take: {', '.join(sorted(given))}")
    if given:
        options["cfg"] = ReportConfig(**given)
    return options


def main(argv=None) -> None:
    parser = arguments()
    args = parser.parse_args(argv)
    run = job(args.job)
    try:
        options = job_options(run, args)
    except ValueError as error:
        parser.error(str(error))
    df = run(build_session(args.master), args.location, **options)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
