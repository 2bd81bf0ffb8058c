"""The command line. Cluster settings come from spark-submit or `spark-defaults.conf`."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from materia import plans
from materia.plans.biologics.folder import CALENDAR_MONTHS
from materia.plans.concepts.fetch import fetch_responses
from materia.plans.downloads.fetch import build_candidate_urls, download_latest
from materia.plans.downloads.row_tables import extract_row_tables
from materia.plans.marts.bundle import export_bundle
from materia.plans.refresh.backfill import Backfill
from materia.plans.refresh.run import SOURCE_AREAS, Refresh, RefreshOptions
from materia.plans.refresh.staged_tables import read_staged_tables
from materia.plans.staging.gated_loading import ValidatedAppend
from materia.plans.staging.loading import replace_tables
from materia.session import build_session
from materia.sinks.warehouse import DEFAULT_SCHEMA, CatalogSchema, JdbcSchema, Schema
from materia.sources.folders import read_landing_folder, read_staging_folder
from materia.sources.http import Fetcher
from materia.sources.rules import (
    read_header_rules,
    read_table_rules,
    write_default_rules,
)
from materia.sources.tables import SCHEMAS, read_table, create_summary_df, table_path

Query = Callable[[SparkSession, str], DataFrame]

# Maps JDBC options to environment variables, which keeps credentials off the command line.
JDBC_CREDENTIALS = {"user": "MATERIA_DB_USER", "password": "MATERIA_DB_PASSWORD"}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules, keyed by name."""
    submodules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [*(info.name for info in submodules if info.ispkg), "materia.streaming"]
    modules = [importlib.import_module(f"{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_target_schema(spark: SparkSession, args: argparse.Namespace) -> Schema:
    if not args.jdbc_url:
        return CatalogSchema(spark, args.schema, args.location)
    env_vars = {
        option: name for option, name in JDBC_CREDENTIALS.items() if name in os.environ
    }
    credentials = {option: os.environ[name] for option, name in env_vars.items()}
    return JdbcSchema(spark, args.jdbc_url, args.schema, credentials)


def _list(args: argparse.Namespace) -> bool:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")
    return True


def _query(args: argparse.Namespace) -> bool:
    """Run one query, and show its first rows or write all of them."""
    result_df = discover_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
    return True


def _download(args: argparse.Namespace) -> bool:
    """Download the newest release of a source into the landing folder."""
    candidates = build_candidate_urls(
        build_session(), args.templates, date.today(), args.months_back
    )
    downloaded_file = download_latest(candidates, args.landing_dir, args.folder)
    print(downloaded_file or "no address gave real data")
    return downloaded_file is not None


def _prepare(args: argparse.Namespace) -> bool:
    """Make input tables from folders of downloads or staged CSV files, or from drug names."""
    spark = build_session()

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        mode = "overwrite" if args.replace else "errorifexists"
        df.write.parquet(table_path(args.data_dir, name), mode=mode)
        return read_table(spark, args.data_dir, name)

    write_default_rules(spark, args.data_dir)
    if args.landing_dir:
        landed_df = write_and_reload(
            "landed_files", read_landing_folder(spark, args.landing_dir)
        )
        row_tables = extract_row_tables(
            landed_df, read_header_rules(spark, args.data_dir)
        )
        for name, df in row_tables.items():
            write_and_reload(name, df)
    if args.staging_dir:
        write_and_reload("staged_files", read_staging_folder(spark, args.staging_dir))
    if args.names:
        write_and_reload(
            "lookup_names",
            create_summary_df(spark, enumerate(args.names, 1), SCHEMAS["lookup_names"]),
        )
    return True


def _fetch(args: argparse.Namespace) -> bool:
    """Fetch missing concept service responses for the drug names."""
    names_df = read_table(build_session(), args.data_dir, "lookup_names")
    log_dir = table_path(args.data_dir, "service_responses")
    fetch_responses(
        names_df, args.service_url, log_dir, Fetcher(connections=args.connections)
    )
    return True


def _refresh(args: argparse.Namespace) -> bool:
    """Build the star schema tables, validate them, and load them if they pass."""
    spark = build_session()
    options = RefreshOptions(
        areas=args.only,
        skip_ingest=args.skip_ingest,
        skip_validation=args.skip_validation,
        scan_downloads=args.scan_downloads,
        skip_load=args.skip_load,
        append=args.append,
        force_load=args.force_load,
    )
    refresh = Refresh(
        spark, args.data_dir, args.work_dir, _get_target_schema(spark, args), options
    )
    succeeded = refresh.run()
    refresh.summary().orderBy("table_name").show(truncate=False)
    return succeeded


def _backfill(args: argparse.Namespace) -> bool:
    """Load each landed release separately, with curated tables overriding its listings."""
    spark = build_session()
    landed_df = read_table(spark, args.data_dir, "landed_files")
    backfill = Backfill(
        landed_df, read_header_rules(spark, args.data_dir), args.ignore_curated
    )
    target = CatalogSchema(spark, args.schema, args.location)
    summary_df = backfill.run(
        read_table_rules(spark, args.data_dir), args.work_dir, target
    )
    summary_df.groupBy("table_name", "origin", "status").count().orderBy(
        "table_name"
    ).show(100, False)
    return summary_df.filter("status = 'failed'").isEmpty()


def _export_marts(args: argparse.Namespace) -> bool:
    """Export data marts from the tables staged by a refresh."""
    spark = build_session()
    staged = read_staged_tables(
        spark, f"{args.work_dir}/staged", read_table_rules(spark, args.data_dir)
    )
    export_bundle(staged.tables, args.out_dir).show()
    return True


def _replace_staged(args: argparse.Namespace) -> bool:
    """Overwrite warehouse tables with the rows of all staged CSV files."""
    spark = build_session()
    staged_df = read_table(spark, args.data_dir, "staged_files")
    rules = read_table_rules(spark, args.data_dir)
    summary_df = replace_tables(
        staged_df, rules, _get_target_schema(spark, args), args.only
    )
    summary_df.show(truncate=False)
    return summary_df.filter("rows_loaded < 0").isEmpty()


def _append_staged(args: argparse.Namespace) -> bool:
    """Append the staged batches that pass validation and aren't loaded yet."""
    spark = build_session()
    target = CatalogSchema(spark, args.schema, args.location)
    loader = ValidatedAppend(
        target, read_table_rules(spark, args.data_dir), args.ledger_dir
    )
    decisions_df = loader.run(
        read_table(spark, args.data_dir, "staged_files"), args.force
    )
    decisions_df.groupBy("decision").count().show()
    return True


def _parser() -> argparse.ArgumentParser:
    def create_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    data = create_parent_parser()
    catalog = create_parent_parser()
    database = create_parent_parser()
    data.add_argument("data_dir", help="folder of the input tables")
    catalog.add_argument("--schema", default=DEFAULT_SCHEMA, help="schema to load into")
    catalog.add_argument("--location", help="folder for the schema's tables")
    database.add_argument(
        "--jdbc-url", help="load into this database instead of Spark's catalog"
    )
    database.add_argument(
        "--only", nargs="+", choices=SOURCE_AREAS, default=list(SOURCE_AREAS)
    )

    parser = argparse.ArgumentParser(prog="materia", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list)

    query = add_command("query", _query, data)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see `materia list`"
    )
    query.add_argument("--output", help="new Parquet folder for the result")

    download = add_command("download", _download)
    download.add_argument("landing_dir")
    download.add_argument("folder", choices=("approved", "biologics"))
    download.add_argument(
        "templates", nargs="+", help="URLs with {year}, {month} or {month_name}"
    )
    download.add_argument(
        "--months-back", type=int, default=CALENDAR_MONTHS, help="months to try"
    )

    prepare = add_command("prepare", _prepare, data)
    prepare.add_argument("--landing-dir", help="holds approved/ and biologics/")
    prepare.add_argument("--staging-dir", help="holds <batch number>/<table>.csv")
    prepare.add_argument("--names", nargs="+", help="drug names to look up")
    prepare.add_argument(
        "--replace", action="store_true", help="replace tables that exist"
    )

    fetch = add_command("fetch", _fetch, data)
    fetch.add_argument("service_url")
    fetch.add_argument("--connections", type=int, default=Fetcher.connections)

    refresh = add_command("refresh", _refresh, data, catalog, database)
    refresh.add_argument("work_dir", help="folder for the staged tables and the report")
    for flag, help_text in {
        "--skip-ingest": "use the tables that an earlier run staged",
        "--skip-validation": "load without checking",
        "--scan-downloads": "also fail on downloads that aren't text",
        "--skip-load": "stop after validation",
        "--append": "add to the tables instead of replacing them",
        "--force-load": "load despite validation errors",
    }.items():
        refresh.add_argument(flag, action="store_true", help=help_text)

    backfill = add_command("backfill", _backfill, data, catalog)
    backfill.add_argument("work_dir", help="folder for the staged tables")
    backfill.add_argument(
        "--ignore-curated", action="store_true", help="always use the listings"
    )

    export = add_command("export-marts", _export_marts, data)
    export.add_argument("work_dir", help="that of the refresh")
    export.add_argument("out_dir")

    add_command("replace-staged", _replace_staged, data, catalog, database)

    append = add_command("append-staged", _append_staged, data, catalog)
    append.add_argument("ledger_dir", help="folder that remembers what was loaded")
    append.add_argument(
        "--force", action="store_true", help="load despite validation errors"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("materia").setLevel(logging.INFO)
    args = _parser().parse_args(argv)
    return 0 if args.run(args) else 1
