"""Run bugmart's jobs and loads."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from bugmart import upkeep
from bugmart.functions.text import MISSING_MARKERS
from bugmart.loader import load_corrections, load_folder, load_rows
from bugmart.model.sql_measures import publish_measures
from bugmart.model.summarize import TOTAL
from bugmart.operators.staging import DumpFormat
from bugmart.plans.catalog import STANDARD_REPORTS, discover_jobs
from bugmart.refresh import refresh_model
from bugmart.schema import USER
from bugmart.session import get_session, side_by_side
from bugmart.slice_store import SliceStore
from bugmart.sources.claims import ClaimLostError
from bugmart.sources.dump_folder import DumpFolder
from bugmart.sources.feed import read_dump_row_stream
from bugmart.sources.revisions import RETAINED_VERSIONS, publish
from bugmart.sources.tables import register_star_tables, read_star
from bugmart.sources.warehouse import Warehouse
from bugmart.streaming.alerts import ResolutionAlerts
from bugmart.streaming.arrivals import ArrivalMonitor
from bugmart.streaming.bugs import CurrentStateSink, HistorySink
from bugmart.streaming.folder import FolderLoader
from bugmart.streaming.users import NewUsersSink

_SIMPLE_SINKS = {
    "history": HistorySink,
    "state": CurrentStateSink,
    "arrivals": ArrivalMonitor,
}
# Conventional exit code for a transient failure, where a retry may succeed.
EXIT_TEMPFAIL = 75


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("bugmart").setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except ClaimLostError as error:
        logging.getLogger("bugmart").error("%s", error)
        return EXIT_TEMPFAIL


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    result = discover_jobs()[arguments.job](
        get_session(), arguments.data_dir, **dict(arguments.set)
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=False)


def _publish(arguments: argparse.Namespace) -> None:
    spark, jobs = get_session(), discover_jobs()

    def publish_report(name: str) -> None:
        job_params = inspect.signature(jobs[name]).parameters
        job_kwargs = {"year": arguments.year} if "year" in job_params else {}
        publish(
            jobs[name](spark, arguments.data_dir, **job_kwargs),
            name,
            arguments.output_dir,
        )

    job_names = dict.fromkeys(arguments.job or STANDARD_REPORTS)
    side_by_side(spark, *(partial(publish_report, name) for name in job_names))


def _refresh(arguments: argparse.Namespace) -> None:
    refresh_model(
        get_session(),
        _open_existing_warehouse(arguments).location,
        arguments.output_dir,
    )


def _slice(arguments: argparse.Namespace) -> None:
    store = SliceStore(get_session(), arguments.output_dir)
    store.refresh(_open_existing_warehouse(arguments))
    group_by = arguments.by
    filters = dict(arguments.where)
    counts = store.count({"asked": filters}, group_by, TOTAL if group_by else ())
    counts.drop("slice_name").show(arguments.rows, truncate=False)


def _sql(arguments: argparse.Namespace) -> None:
    spark = get_session().newSession()
    register_star_tables(spark, arguments.data_dir, arguments.database)
    publish_measures(spark, arguments.database)
    spark.catalog.setCurrentDatabase(arguments.database)
    spark.sql(arguments.statement).show(arguments.rows, truncate=False)


def _reorganize(arguments: argparse.Namespace) -> None:
    upkeep.reorganize(_open_existing_warehouse(arguments))


def _load(arguments: argparse.Namespace) -> int:
    return 1 if load_folder(*_get_warehouse_and_folder(arguments)) else 0


def _watch(arguments: argparse.Namespace) -> None:
    warehouse, folder = _get_warehouse_and_folder(arguments)
    loader = FolderLoader(warehouse, folder, arguments.readable)
    loader.start(folder.watch(), arguments.every).awaitTermination()


def _add_rows(arguments: argparse.Namespace) -> None:
    load_rows(
        _open_existing_warehouse(arguments), get_session().read.parquet(arguments.rows)
    )


def _apply_corrections(arguments: argparse.Namespace) -> None:
    load_corrections(
        _open_existing_warehouse(arguments), get_session().read.parquet(arguments.rows)
    )


def _list_superseded(arguments: argparse.Namespace) -> None:
    retained_versions = arguments.readable or RETAINED_VERSIONS
    warehouse = _open_existing_warehouse(arguments)
    for folder in (
        *upkeep.expire(warehouse, retained_versions),
        *warehouse.leftovers(),
    ):
        print(folder)


def _stream(arguments: argparse.Namespace) -> None:
    if arguments.job not in _SIMPLE_SINKS and not arguments.stored:
        raise SystemExit(f"The {arguments.job} stream needs --stored.")
    spark = get_session()
    location = arguments.location
    if arguments.job == "users":
        sink = NewUsersSink(
            spark, location, read_star(spark, arguments.stored).dimension(USER)
        )
    elif arguments.job == "alerts":
        sink = ResolutionAlerts(spark, location, read_star(spark, arguments.stored))
    else:
        sink = _SIMPLE_SINKS[arguments.job](spark, location)
    sink.start(
        read_dump_row_stream(spark, arguments.inbox), arguments.every
    ).awaitTermination()


def _withdraw_day(arguments: argparse.Namespace) -> None:
    upkeep.withdraw(_open_existing_warehouse(arguments), arguments.day)


def _repair(arguments: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(arguments)
    upkeep.repair(warehouse)
    upkeep.restore_missing_members(warehouse)


def _open_existing_warehouse(arguments: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(get_session(), arguments.warehouse, arguments.database)
    if not warehouse.exists():
        raise SystemExit(f"There is no warehouse at {arguments.warehouse}.")
    return warehouse.create()


def _get_warehouse_and_folder(
    arguments: argparse.Namespace,
) -> tuple[Warehouse, DumpFolder]:
    spark = get_session()
    folder = DumpFolder(
        spark,
        arguments.folder,
        pattern=arguments.pattern,
        encoded_names=arguments.encoded_names,
        notation=DumpFormat(
            [*MISSING_MARKERS, *arguments.missing], arguments.date_format
        ),
    )
    return Warehouse(spark, arguments.warehouse, arguments.database), folder


def _parse_parameter(assignment: str) -> tuple[str, Any]:
    name, raw_value = assignment.split("=", 1)
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bugmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(command=handler)
        return command

    add_command("list", _list_jobs, "list the jobs")
    _add_job_arguments(
        add_command("run", _run_job, "run a job on a data folder or warehouse")
    )
    _add_publish_arguments(
        add_command("publish", _publish, "refresh the tables behind the reports")
    )
    load = add_command(
        "load", _load, "load a folder of CSV dumps, up to its first bad file"
    )
    watch = add_command("watch", _watch, "load the CSV dumps that are new in a folder")
    stream = add_command(
        "stream", _stream, "feed newly arrived dump rows to a streaming job"
    )
    withdraw = add_command(
        "withdraw", _withdraw_day, "take a bad snapshot out of a warehouse"
    )
    repair = add_command(
        "mend", _repair, "repair a warehouse's history and restore erased members"
    )
    add = add_command(
        "add", _add_rows, "load a further week of dump rows into a warehouse"
    )
    correct = add_command(
        "correct", _apply_corrections, "load corrected rows and release their files"
    )
    superseded = add_command(
        "superseded", _list_superseded, "list the folders that can be deleted"
    )
    refresh = add_command(
        "refresh", _refresh, "update the wide table and report from the changes"
    )
    reorganize = add_command(
        "reorganize", _reorganize, "lay the whole history out anew"
    )
    slice_command = add_command(
        "slice", _slice, "count a slice exactly, from summaries that are kept up"
    )

    _add_sql_arguments(
        add_command("sql", _sql, "publish the measures, and run a statement on them")
    )
    _add_stream_arguments(stream)
    for command in (add, correct):
        command.add_argument(
            "rows", help="the Parquet file or folder that holds the rows"
        )
    for command in (watch, superseded):
        command.add_argument(
            "--readable", type=int, help="how many states of the facts to keep"
        )
    for command in (load, watch):
        _add_folder_arguments(command)
    write_commands = (load, watch, withdraw, repair, add, correct, reorganize)
    for command in (*write_commands, superseded, refresh, slice_command):
        command.add_argument("warehouse")
        command.add_argument("--database", help="the warehouse's name in the catalog")
    for command in (watch, stream):
        command.add_argument(
            "--every", help='keep running at an interval such as "1 hour"'
        )
    withdraw.add_argument(
        "day", type=datetime.date.fromisoformat, help="its date, as yyyy-MM-dd"
    )
    refresh.add_argument("output_dir")
    _add_slice_arguments(slice_command)
    return parser


def _add_slice_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("output_dir", help="where the summaries are kept")
    command.add_argument(
        "--where",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="ATTRIBUTE=VALUE",
        help="a member, or a JSON list of members",
    )
    command.add_argument(
        "--by", action="append", default=[], help="an attribute to group by"
    )
    command.add_argument("--rows", type=int, default=50, help="how many rows to show")


def _add_sql_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("data_dir")
    command.add_argument("statement", nargs="?", default="TABLE published_measures")
    command.add_argument("--database", default="bugs", help="the name to publish under")
    command.add_argument("--rows", type=int, default=50, help="how many rows to show")


def _add_job_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("job", choices=discover_jobs(), metavar="job")
    command.add_argument("data_dir")
    command.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    command.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )


def _add_publish_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("data_dir")
    command.add_argument("output_dir")
    command.add_argument(
        "--year", type=int, help="the dashboards' year; all years without it"
    )
    command.add_argument(
        "--job",
        choices=discover_jobs(),
        action="append",
        metavar="JOB",
        help="instead of the usual set",
    )


def _add_folder_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("folder")
    command.add_argument(
        "--pattern", default=DumpFolder.pattern, help="the files to load"
    )
    command.add_argument(
        "--encoded-names", action="store_true", help="names are percent-encoded"
    )
    command.add_argument(
        "--missing",
        action="append",
        default=[],
        help="a further text that means no value",
    )
    command.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further format, such as dd.MM.yyyy",
    )


def _add_stream_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("job", choices=[*_SIMPLE_SINKS, "users", "alerts"])
    command.add_argument(
        "inbox", help="the folder in which Parquet files of dump rows arrive"
    )
    command.add_argument("location", help="where the job keeps its tables and progress")
    command.add_argument(
        "--stored", help="the data folder or warehouse to compare with"
    )
