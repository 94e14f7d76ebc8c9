"""Command-line interface: ``python -m patronage <command>``, or ``spark-submit`` with ``patronage/__main__.py``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage import catalog
from patronage.plans import analyst_sql, load, report
from patronage.plans.assumptions import Assumptions, SettingsError
from patronage.plans.refresh import PHASES, FullRefresh, store_analyses
from patronage.quality.validation import load_tables_to_validate, validation_report
from patronage.settings import SESSION_SETTINGS
from patronage.shop import Shop
from patronage.sources.csv_files import read_export, write_csv
from patronage.sources.database import DatabaseSettingsError, database_from_environment
from patronage.sources.loading import UnreadableTableError
from patronage.sources.parquet import read_raw, replace_table
from patronage.streaming.catalog import STREAMS, read_landing_stream

MAX_DISPLAY_ROWS = 50


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("patronage")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _make_raw_reader(options: Namespace) -> Callable[[str], DataFrame]:
    if options.format == "csv":
        return partial(read_export, _get_spark_session(), options.input_dir)
    return partial(read_raw, _get_spark_session(), options.input_dir, as_stored=True)


def list_queries(_: Namespace) -> None:
    """List the queries available to the run command."""
    for topic in catalog.TOPICS:
        print(topic)
        for name, query in catalog.get_topic_queries(topic).items():
            print(f"  {name:30}{query.__doc__.splitlines()[0]}")


def run_query(options: Namespace) -> None:
    """Run one query on a directory of raw Parquet tables, then show and optionally save its result."""
    query = catalog.get_all_queries()[options.query]
    query_kwargs = (
        {"output_dir": options.output_dir} if catalog.writes_tables(query) else {}
    )
    result = query(_get_spark_session(), options.data_dir, **query_kwargs)
    _show(
        replace_table(result, f"{options.output_dir}/results/{options.query}")
        if options.output_dir
        else result
    )


def validate(options: Namespace) -> None:
    """Report type mismatches, duplicates, missing values and negative amounts in the exports."""
    _show(validation_report(load_tables_to_validate(_make_raw_reader(options))))


def load_tables(options: Namespace) -> None:
    """Clean the five CSV exports and overwrite the four stored tables."""
    tables = load.load_csv_exports(
        _get_spark_session(), options.input_dir, options.output_dir
    )
    _show(load.describe_tables(tables, count_distinct=False))


def load_database(options: Namespace) -> None:
    """Clean the five exports and overwrite the four tables in the database set by the DB_* environment variables."""
    database = database_from_environment()
    _show(
        load.status_overview(
            load.load_database(
                load.open_shop(_get_spark_session(), _make_raw_reader(options)),
                database,
            )
        )
    )


def analyze_database(options: Namespace) -> None:
    """Run the six analyses read-only on the database set by the DB_* environment variables, and save the results."""
    database = database_from_environment()
    assumptions = Assumptions.read(options.settings)
    _show(
        store_analyses(
            load.fetch_shop(_get_spark_session(), database),
            options.output_dir,
            assumptions,
        )["clv_by_segment"]
    )


def refresh(options: Namespace) -> None:
    """Run the full pipeline from the exports to the campaign models, resuming any unfinished run."""
    job = FullRefresh(
        _get_spark_session(),
        _make_raw_reader(options),
        options.output_dir,
        Assumptions.read(options.settings),
    )
    job.run(stop_after=options.stop_after)
    if pending := job.pending():
        print("Still to do:", ", ".join(pending))
    else:
        _show(job.summary())


def export(options: Namespace) -> None:
    """Run the report's four analyses on the stored clean tables and export them as CSV."""
    shop = Shop.from_stored(_get_spark_session(), options.tables_dir)
    report.export_analyses(shop, options.export_dir, Assumptions.read(options.settings))


def build_report(options: Namespace) -> None:
    """Build the report tables using only the CSV exports."""
    tables = report.build_report(
        _get_spark_session(),
        options.export_dir,
        options.report_dir,
        Assumptions.read(options.settings),
    )
    _show(tables["key_segment_slices"])


def run_sql(options: Namespace) -> None:
    """Run the query in a SQL file against the stored tables, referenced by name."""
    result = analyst_sql.answer(
        _get_spark_session(), options.tables_dir, options.sql_file
    )
    if options.csv:
        write_csv(result, options.csv)
    else:
        _show(result)


def stream(options: Namespace) -> None:
    """Run a streaming job on a landing directory until it has caught up, or indefinitely with --every."""
    spark = _get_spark_session()
    job_spec = STREAMS[options.job]
    job = job_spec.build(
        spark, options.output_dir, Shop.from_stored(spark, options.tables_dir)
    )
    streams = [
        read_landing_stream(spark, options.landing_dir, name)
        for name in job_spec.inputs
    ]
    job.start(
        *streams, every=options.every, state_partitions=options.state_partitions
    ).awaitTermination()
    _show(job.result())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="patronage",
        description="Customer analytics for online shops, on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], None], *path_args: str, **choices
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument, values in choices.items():
            subparser.add_argument(argument, choices=values, metavar=argument)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    def add_format_option(subparser: ArgumentParser) -> ArgumentParser:
        help_text = "read <table>.csv (the default) or raw_<table>.parquet"
        subparser.add_argument(
            "--format", choices=["csv", "parquet"], default="csv", help=help_text
        )
        return subparser

    def add_settings_option(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--settings",
            metavar="FILE",
            help="a TOML file of assumptions and corrected modes",
        )
        return subparser

    add_command("list", list_queries)
    add_command(
        "run", run_query, "data_dir", query=catalog.get_all_queries()
    ).add_argument(
        "--output-dir",
        help="keep the result, and any tables that the query stores, in this folder",
    )
    add_format_option(add_command("validate", validate, "input_dir"))
    add_command("load", load_tables, "input_dir", "output_dir")
    add_format_option(add_command("load-database", load_database, "input_dir"))
    add_settings_option(add_command("analyze-database", analyze_database, "output_dir"))
    refresh_parser = add_settings_option(
        add_format_option(add_command("refresh", refresh, "input_dir", "output_dir"))
    )
    refresh_parser.add_argument("--stop-after", choices=PHASES)
    add_settings_option(add_command("export", export, "tables_dir", "export_dir"))
    add_settings_option(add_command("report", build_report, "export_dir", "report_dir"))
    add_command("sql", run_sql, "tables_dir", "sql_file").add_argument(
        "--csv", metavar="FOLDER", help="export the answer"
    )
    stream_parser = add_command(
        "stream", stream, "landing_dir", "tables_dir", "output_dir", job=STREAMS
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="for example '5 minutes'"
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="about one per core; fixed once started",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a non-zero status on failure."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (UnreadableTableError, DatabaseSettingsError, SettingsError) as error:
        raise SystemExit(str(error)) from error
