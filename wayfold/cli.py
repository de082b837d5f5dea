"""Load, maintain and analyse GPS tracks with Spark."""

import argparse
import datetime
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wayfold.ingest.daily import load_by_day
from wayfold.ingest.loading import load_tree
from wayfold.ingest.merging import merge_into, merge_users
from wayfold.ingest.reconciling import Reconciliation
from wayfold.jobs import all_jobs
from wayfold.operators.proximity import Closeness
from wayfold.plans.numbered import ANALYSES, run_analysis
from wayfold.plans.users import table_counts
from wayfold.session import build_session
from wayfold.sources.catalog import Namespace
from wayfold.sources.database import Database
from wayfold.sources.delivery import DeliveryTree
from wayfold.sources.scratch import save
from wayfold.sources.store import TableStore
from wayfold.sources.tables import read_activities, read_points, read_stored_tables
from wayfold.storage.erasure import erase_users
from wayfold.storage.relational import append_tables, export_tables, import_tables
from wayfold.streaming.loading import InboxLoader, TrackFileLoader

# Read from the environment because command-line arguments are visible to other users on the host.
PASSWORD_ENV_VAR = "WAYFOLD_DB_PASSWORD"

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wayfold").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _load(arguments: Arguments) -> None:
    """Load a directory tree of raw files into a new data directory."""
    load_tree(_get_session(arguments), arguments.root, arguments.data_dir)
    _show_counts(arguments)


def _load_daily(arguments: Arguments) -> None:
    """Incrementally load new track files, one batch per arrival date."""
    spark = _get_session(arguments)
    tree = DeliveryTree(spark, arguments.root)
    store = TableStore(spark, arguments.data_dir)
    merge_users(store, tree)
    if failures := load_by_day(tree, store, strict=arguments.strict):
        raise ValueError(f"not loaded: {', '.join(map(str, failures))}")
    _show_counts(arguments)


def _merge(arguments: Arguments) -> None:
    """Merge a directory tree of raw files into an existing data directory."""
    spark = _get_session(arguments)
    merge_into(
        TableStore(spark, arguments.data_dir), DeliveryTree(spark, arguments.root)
    )
    _show_counts(arguments)


def _catch_up(arguments: Arguments) -> None:
    """Run a streaming load of the track files that arrived since the last run."""
    loader_cls = InboxLoader if arguments.inbox else TrackFileLoader
    loader = loader_cls(_get_session(arguments), arguments.root, arguments.data_dir)
    loader.catch_up(
        loader.notices(arguments.inbox) if arguments.inbox else loader.polls()
    )
    merge_users(loader.store, DeliveryTree(loader.spark, arguments.root))
    _show_counts(arguments)


def _verify(arguments: Arguments) -> None:
    """Reconcile stored tracks against the raw files and show the mismatches."""
    spark = _get_session(arguments)
    stored_tables = read_activities(spark, arguments.data_dir), read_points(
        spark, arguments.data_dir
    )
    reconciliation = Reconciliation(DeliveryTree(spark, arguments.root), *stored_tables)
    if arguments.points:
        _show(reconciliation.differences(), arguments)
    else:
        _show(reconciliation.summary().filter("status != 'same'"), arguments)


def _erase(arguments: Arguments) -> None:
    """Copy a data directory, excluding the users listed in a text file (one id per line)."""
    spark = _get_session(arguments)
    users = spark.read.text(arguments.id_list).filter("value != ''")
    _show(
        erase_users(spark, arguments.data_dir, users=users, target=arguments.target),
        arguments,
    )


def _analyse(arguments: Arguments) -> None:
    """Run one of the twelve standard analyses."""
    spark = _get_session(arguments)
    data_dir = arguments.data_dir
    if arguments.output:
        results = run_analysis(spark, data_dir, arguments.number, arguments.output)
    else:
        results = {
            job.__name__: job(spark, data_dir) for job in ANALYSES[arguments.number]
        }
    for name, df in results.items():
        print(name)
        _show(df, arguments)


def _jobs(_: Arguments) -> None:
    """List the jobs available to 'run'."""
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: Arguments) -> None:
    """Run any job by name."""
    job = all_jobs().get(arguments.job)
    if job is None:
        raise ValueError(f"there is no job {arguments.job}; 'jobs' lists them")
    raw_options = dict(arguments.options)
    defaults = job.__kwdefaults__ or {}
    if not raw_options.keys() <= defaults.keys():
        raise ValueError(
            f"the options of {arguments.job} are: {', '.join(defaults) or 'none'}"
        )
    options = {
        name: _parse_option(text, defaults[name]) for name, text in raw_options.items()
    }
    df = job(_get_session(arguments), arguments.data_dir, **options)
    _show(save(df, arguments.output) if arguments.output else df, arguments)


def _catalog(arguments: Arguments) -> None:
    """List, create, show or drop the tables in a catalog namespace."""
    namespace = Namespace(_get_session(arguments), arguments.namespace)
    if arguments.create:
        namespace.create()
    if arguments.drop:
        namespace.drop_table(arguments.drop)
    if arguments.show:
        _show(namespace.read(arguments.show), arguments)
    else:
        print(*namespace.tables(), sep="\n")


def _export(arguments: Arguments) -> None:
    """Export a data directory's tables to a relational database."""
    database = _get_database(arguments)
    tables = read_stored_tables(database.spark, arguments.data_dir)
    _show(export_tables(tables, database, arguments.rejects), arguments)


def _append(arguments: Arguments) -> None:
    """Append a data directory's new rows to existing database tables, which order points by id."""
    database = _get_database(arguments)
    tables = read_stored_tables(database.spark, arguments.data_dir)
    append_tables(tables, database, arguments.rejects)


def _import(arguments: Arguments) -> None:
    """Import a relational database's tables into a new data directory."""
    import_tables(_get_database(arguments), arguments.data_dir)
    _show_counts(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayfold", description=__doc__)
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[[Arguments], None], *positionals: str):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("load", _load, "root", "data_dir")
    daily_parser = add_command("load-daily", _load_daily, "root", "data_dir")
    daily_parser.add_argument(
        "--strict",
        action="store_true",
        help="let one malformed line fail its whole day",
    )
    add_command("merge", _merge, "root", "data_dir")
    catch_up_parser = add_command("catch-up", _catch_up, "root", "data_dir")
    catch_up_parser.add_argument(
        "--inbox", help="a folder of text files that list the new files' paths"
    )
    verify_parser = add_command("verify", _verify, "root", "data_dir")
    verify_parser.add_argument(
        "--points", action="store_true", help="show each point that differs"
    )
    add_command("erase", _erase, "data_dir", "id_list", "target")

    analyse_parser = add_command("analyse", _analyse)
    analyse_parser.add_argument("number", type=int, choices=ANALYSES)
    analyse_parser.add_argument("data_dir")
    add_command("jobs", _jobs)
    run_parser = add_command("run", _run, "job", "data_dir")
    run_parser.add_argument(
        "options",
        type=_pair,
        nargs="*",
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    for report_parser in (analyse_parser, run_parser):
        report_parser.add_argument(
            "--output", help="a new folder to save the result in"
        )

    catalog_parser = add_command("catalog", _catalog, "namespace")
    catalog_parser.add_argument(
        "--create", action="store_true", help="create the absent tables"
    )
    catalog_parser.add_argument("--show", metavar="TABLE")
    catalog_parser.add_argument("--drop", metavar="TABLE")

    export_parser = add_command("export", _export, "data_dir", "url", "rejects")
    append_parser = add_command("append", _append, "data_dir", "url", "rejects")
    import_parser = add_command("import", _import, "url", "data_dir")
    for jdbc_parser in (export_parser, append_parser, import_parser):
        jdbc_parser.add_argument(
            "--table", help="the database's own name of a table", **key_value_kwargs
        )
        jdbc_parser.add_argument(
            "--jdbc",
            help=f"a JDBC option; the password is ${PASSWORD_ENV_VAR}",
            **key_value_kwargs,
        )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_option(text: str, default: object) -> object:
    """Parse an option string into the type of its default value."""
    match default:
        case int() | float() | Fraction():
            return type(default)(text)
        case datetime.date():
            return datetime.date.fromisoformat(text)
        case (first, *_):
            return tuple(_parse_option(part, first) for part in text.split(","))
        case Closeness():
            metres, seconds = text.split(",")
            return Closeness(float(metres), int(seconds))
    return text


def _get_session(arguments: Arguments) -> SparkSession:
    return build_session(dict(arguments.conf))


def _get_database(arguments: Arguments) -> Database:
    properties = dict(arguments.jdbc)
    if PASSWORD_ENV_VAR in os.environ:
        properties["password"] = os.environ[PASSWORD_ENV_VAR]
    return Database(
        _get_session(arguments), arguments.url, properties, names=dict(arguments.table)
    )


def _show(df: DataFrame, arguments: Arguments) -> None:
    df.show(arguments.rows, truncate=False)


def _show_counts(arguments: Arguments) -> None:
    _show(table_counts(_get_session(arguments), arguments.data_dir), arguments)
