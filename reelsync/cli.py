"""The command line: list the jobs, run one, or start the service."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from reelsync.jobs import JOB_MODULES, JOBS
from reelsync.plans.sync.service import run_service
from reelsync.session import build_session
from reelsync.sources.jdbc import Database
from reelsync.sources.scratch import temporary_scratch
from reelsync.sources.storage import next_numbered_folder
from reelsync.streaming.runner import TriggerConfig


def _list_jobs(_: argparse.Namespace) -> None:
    for module in JOB_MODULES:
        print(f"\n{module.__doc__}")
        for name in module.__all__:
            print(f"  {name:26}{inspect.getdoc(JOBS[name]).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.job)
    job = JOBS[arguments.job]
    available = {
        "out_dir": arguments.out,
        "pace": TriggerConfig(arguments.files_per_batch, arguments.every),
    }
    options = {
        name: available[name]
        for name in inspect.signature(job).parameters
        if name in available
    }
    path = next_numbered_folder(spark, f"{arguments.out}/results/{arguments.job}")
    with temporary_scratch(spark):
        job(spark, arguments.data, **options).write.parquet(path)
    print(path)


def _start_service(arguments: argparse.Namespace) -> None:
    paths = arguments.source, arguments.target, arguments.state
    database = arguments.database and Database(arguments.database)
    for table in run_service(build_session(), *paths, database=database).values():
        print(table.path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsync", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run a job and save its result as Parquet")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--out", required=True, help="folder for the job's tables, state and result"
    )
    run.add_argument(
        "--every", help="keep a stream running at this interval, like '30 seconds'"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="most input files in one micro-batch"
    )
    run.set_defaults(command=_run_job)

    service = commands.add_parser(
        "service", help="migrate a source, then sync the three indexes"
    )
    service.add_argument(
        "--source", required=True, help="SQLite files, or a .parquet of rows"
    )
    service.add_argument(
        "--target", required=True, help="folder of stored and document tables"
    )
    service.add_argument("--state", required=True, help="folder of sync marks")
    service.add_argument(
        "--database", help="JDBC address of a database for the stored tables"
    )
    service.set_defaults(command=_start_service)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelsync").setLevel(logging.INFO)
    arguments.command(arguments)
