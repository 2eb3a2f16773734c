"""Command-line interface: `python -m tablemill <command>`, or `__main__.py` via `spark-submit`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablemill.plans.films import queries as film_queries
from tablemill.plans.films import staging
from tablemill.plans.films.build import build_model
from tablemill.plans.films.mirror import load_from_mirror
from tablemill.plans.films.readers import LegacyReaders
from tablemill.plans.films.views import Films
from tablemill.plans.landing import queries as landing_queries
from tablemill.plans.landing.delivery import read_tables
from tablemill.plans.landing.load import load_folder, read_loaded
from tablemill.plans.landing.prices import DAILY_PRICES
from tablemill.plans.landing.replay import replay_errors, build_replay_report
from tablemill.plans.shops import queries as shop_queries
from tablemill.plans.shops.catalogue import CATALOGUE_CSV, build_catalogue
from tablemill.session import get_session
from tablemill.sources import scratch
from tablemill.sources.naming import register_tables
from tablemill.sources.store import TableStore
from tablemill.streaming import crawls, credits, landing, ratings
from tablemill.streaming.runner import Arrivals

Command = Callable[[SparkSession, Namespace], None]

# Job name -> (streaming job, optional loader for its static input from the data directory).
STREAMING_JOBS = {
    "credits": (credits.stage_credits, None),
    "ratings": (ratings.upsert_ratings, lambda *args: Films.from_tables(*args).ratings),
    "genre-days": (
        ratings.track_genre_days,
        lambda *args: Films.from_tables(*args).titles,
    ),
    "vote-surges": (ratings.flag_vote_surges, None),
    "csv-files": (landing.append_files, lambda *args: lambda: read_tables(*args)[1]),
    "offers": (crawls.upsert_offers, None),
    "crawl-sessions": (crawls.track_sessions, None),
}

UPSERTED_TABLES = (
    credits.STAGED_CREDITS,
    ratings.CURRENT_RATINGS,
    ratings.LAST_READINGS,
    ratings.GENRE_DAYS,
    ratings.VOTE_STEPS,
    crawls.OFFERS,
    crawls.SESSIONS,
    DAILY_PRICES,
)

# Readers for the upserted tables and the views derived from them, which cannot be read as stored.
VIEWS = {table.name: table.read for table in UPSERTED_TABLES} | {
    "genre_ratings": ratings.genre_days,
    "vote_surges": ratings.vote_surges,
}


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs that run on a directory of input tables, keyed by name."""
    return {
        name: job
        for module in (film_queries, landing_queries, shop_queries)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.name == "list":
        for name, job in get_batch_jobs().items():
            print(f"{name:30}{job.__doc__}")
    else:
        options.command(SparkSession.getActiveSession() or get_session(), options)


def _build_model(spark: SparkSession, options: Namespace) -> None:
    """Build the film model from the seven dump files."""
    readers = LegacyReaders() if options.legacy else None
    build_model(spark, options.source, options.target, readers).sort("table_name").show(
        100, False
    )


def _load_mirror(spark: SparkSession, options: Namespace) -> None:
    """Build the film model from the landed dumps listed on a stored mirror page."""
    load_from_mirror(
        spark.read.parquet(options.fetches), options.landing, options.target
    ).show()


def _stage_dumps(spark: SparkSession, options: Namespace) -> None:
    """Load the seven dump files into staging tables and report line counts by outcome."""
    with scratch.scope(spark):
        lines = staging.read_all_files(spark, options.source)
        release = staging.stage_dumps(lines, TableStore(spark, options.target))
    staging.count_staging_outcomes(release).sort("dump_name").show(truncate=False)


def _load_csv(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files with unknown schemas into typed tables and error tables."""
    column_types = dict(declaration.rsplit("=", 1) for declaration in options.type)
    report = load_folder(
        spark,
        options.source,
        options.target,
        options.table,
        column_types,
        field_delimiter=options.delimiter,
        quote_mark=options.quote,
        has_header=options.header,
        load_date=options.date,
    )
    report.sort("accepted", "file_id").show(truncate=False)
    if rejected_count := report.filter("NOT accepted").count():
        raise SystemExit(
            f"files that are not UTF-8 and were not loaded: {rejected_count}"
        )


def _replay_errors(spark: SparkSession, options: Namespace) -> None:
    """Replay the repairable rejected records of a csv-files stream."""
    store = TableStore(spark, options.target)
    _show_or_export(build_replay_report(store.release(), replay_errors(store)), options)


def _read_loaded(spark: SparkSession, options: Namespace) -> None:
    """Show or export a table loaded by load-csv."""
    _show_or_export(
        read_loaded(TableStore(spark, options.target), options.table, options.errors),
        options,
    )


def _build_catalogue(spark: SparkSession, options: Namespace) -> None:
    """Build the book catalogue from a Parquet table of fetches and print its CSV directory."""
    release = build_catalogue(spark.read.parquet(options.fetches), options.target)
    print(*release.paths(CATALOGUE_CSV))


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a batch job on a directory of input tables."""
    job = get_batch_jobs().get(options.job)
    if job is None:
        raise SystemExit(
            f"there is no job {options.job}; the list command names them all"
        )
    if options.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} stores no tables; use --output to keep its result"
        )
    _show_or_export(job(spark, options.data, *filter(None, [options.target])), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update published tables as Parquet files arrive in a directory."""
    job, load_static_input = STREAMING_JOBS[options.job]
    if load_static_input and not options.data:
        raise SystemExit(f"{options.job} needs --data")
    source = Arrivals(options.arrivals, options.files_per_batch, options.interval)
    static_inputs = (
        [load_static_input(spark, options.data)] if load_static_input else []
    )
    job(source, TableStore(spark, options.target), *static_inputs).awaitTermination()


def _read(spark: SparkSession, options: Namespace) -> None:
    """Show or export a published table, or the genre_ratings or vote_surges view."""
    release = TableStore(spark, options.target).release()
    read_view = VIEWS.get(options.table)
    _show_or_export(
        read_view(release) if read_view else release.read(options.table), options
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against a target's published tables, each registered under its own name."""
    release = TableStore(spark, options.target).release()
    register_tables(release, release.tables.keys() - VIEWS.keys() - {CATALOGUE_CSV})
    for name in release.tables.keys() & VIEWS.keys():
        VIEWS[name](release).createOrReplaceTempView(name)
    _show_or_export(spark.sql(options.query), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the upserted tables to one row per key. Run only while no job is writing to them."""
    with TableStore(spark, options.target).change() as transaction:
        for table in UPSERTED_TABLES:
            table.compact(transaction)


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the data directories that the latest release no longer references."""
    for folder in TableStore(spark, options.target).superseded_folders():
        print(folder)


def _show_or_export(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablemill")
    subparsers = parser.add_subparsers(dest="name", required=True)
    subparsers.add_parser("list", help="List the jobs that run can start.")

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    build_parser = add_command("build-model", _build_model, "source", "target")
    build_parser.add_argument(
        "--legacy", action="store_true", help="read values as the old loader did"
    )

    add_command("load-mirror", _load_mirror, "fetches", "landing", "target")
    add_command("stage-dumps", _stage_dumps, "source", "target")

    load_parser = add_command("load-csv", _load_csv, "source", "target")
    load_parser.add_argument(
        "--table", help="the table for all files; by default each file's own name"
    )
    load_parser.add_argument(
        "--type", action="append", default=[], metavar="COLUMN=INTEGER|REAL|TEXT"
    )
    load_parser.add_argument("--delimiter", help="by default detected for each file")
    load_parser.add_argument("--quote", help="by default detected for each file")
    load_parser.add_argument(
        "--header", action=BooleanOptionalAction, help="by default detected"
    )
    load_parser.add_argument(
        "--date", type=date.fromisoformat, help="the load date; by default today"
    )

    read_loaded_parser = add_command("read-loaded", _read_loaded, "target", "table")
    read_loaded_parser.add_argument(
        "--errors", action="store_true", help="the table's rejected rows"
    )

    add_command("build-catalogue", _build_catalogue, "fetches", "target")

    run_parser = add_command("run", _run, "job", "data")
    run_parser.add_argument("--target", help="where the job publishes its tables")
    add_command("compact", _compact, "target")
    add_command("superseded", _superseded, "target")
    read_parser = add_command("read", _read, "target", "table")
    sql_parser = add_command("sql", _sql, "target", "query")
    for subparser in (
        read_loaded_parser,
        run_parser,
        read_parser,
        sql_parser,
        add_command("replay-errors", _replay_errors, "target"),
    ):
        subparser.add_argument(
            "--output", help="a new Parquet folder for all rows; else a few are shown"
        )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument("arrivals")
    stream_parser.add_argument("target")
    stream_parser.add_argument(
        "--data", help="the folder of input tables, for jobs that look things up"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval", help="keep running, and look this often: '1 minute'"
    )
    return parser
