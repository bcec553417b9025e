"""Load, build, refresh and query football tournament data on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.catalog import QUERIES
from touchline.functions.text import register_name_key
from touchline.model.benchmarks import BENCHMARK_SCHEMA
from touchline.model.star import PUBLISHED_OBJECTS, Model
from touchline.plans import load, warehouse
from touchline.session import session_builder
from touchline.sources.csv_files import CsvFolder, export_csv, read_csv
from touchline.sources.schemas import EDITION_COLUMNS, SCHEMAS
from touchline.sources.store import create_empty_df
from touchline.sources.tables import Warehouse, open_tables

# The columns by which results are meant to be read, most significant first.
_SORT_COLUMNS = (
    *EDITION_COLUMNS,
    *(
        "line_no",
        "selection",
        "visual",
        "direction",
        "group_name",
        "pos_order",
        "band_order",
    ),
    *("bucket_order", "place", "player_rank", "match_no", "goal_order"),
)
_DISPLAY_ROW_LIMIT = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its input was refused."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        result = args.command(spark, args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show or _DISPLAY_ROW_LIMIT, truncate=60)
    except (ValueError, FileNotFoundError, AnalysisException) as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query or job by name."""
    query = QUERIES[args.query]
    result = query(spark, args.data_dir, **_parse_query_options(query, args.set))
    if args.edition:
        if not set(EDITION_COLUMNS) <= set(result.columns):
            raise ValueError(f"{args.query} does not answer per edition")
        for name, value in zip(EDITION_COLUMNS, args.edition):
            result = result.filter(result[name] == value)
    if args.output:
        return result
    leading = [name for name in _SORT_COLUMNS if name in result.columns]
    return result.orderBy(*leading, *result.columns)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print the whole report of one tournament."""
    report = QUERIES["edition_report"](
        spark, args.data_dir, args.competition_id, args.year
    )
    args.show = args.show or report.count()
    return report


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the tables of a data folder and its star schema."""
    model = Model.open(spark, args.data_dir)
    for name, rows in model.objects(*model.tables, *PUBLISHED_OBJECTS).items():
        rows.createOrReplaceTempView(name)
    register_name_key(spark)
    return spark.sql(args.statement)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the ten source tables as CSV, and show their column totals."""
    tables = open_tables(spark, args.data_dir)
    export_csv(spark, tables, args.csv_dir)
    return load.column_totals(tables)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import the ten source tables from CSV, and show their column totals."""
    return load.column_totals(
        load.load_sources(_open_csv_folder(spark, args), args.target)
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a warehouse from CSV files, or resume a build that was stopped."""
    built = warehouse.build_warehouse(
        _open_csv_folder(spark, args), **_resolve_warehouse_arguments(spark, args)
    )
    return warehouse.edition_row_counts(built.published).orderBy(*EDITION_COLUMNS)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace a warehouse's content with new CSV files, and show the integrity checks."""
    fresh = warehouse.refresh_warehouse(
        _open_csv_folder(spark, args), **_resolve_warehouse_arguments(spark, args)
    )
    return fresh.private["integrity_checks"].orderBy("check_no")


def _open_csv_folder(spark: SparkSession, args: argparse.Namespace) -> CsvFolder:
    return CsvFolder(spark, args.csv_dir, tuple(args.edition) if args.edition else None)


def _resolve_warehouse_arguments(spark: SparkSession, args: argparse.Namespace) -> dict:
    """The fixes and history that are named, or else those that the warehouse already has."""
    stored = Warehouse(spark, args.target).private

    def table(path: str | None, name: str, schema: StructType) -> DataFrame:
        if path is None:
            return stored[name] if name in stored else create_empty_df(spark, schema)
        if path.endswith(".csv"):
            return read_csv(spark, path, schema)
        return spark.read.schema(schema).parquet(path)

    return {
        "target": args.target,
        "fixes": table(args.fixes, "fixes", SCHEMAS["fixes"]),
        "history": table(args.history, "benchmark_history", BENCHMARK_SCHEMA),
    }


def _parse_query_options(query: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Read NAME=VALUE settings as the types that the query declares. An empty text is None."""
    parameters = inspect.signature(query).parameters.values()
    types = {p.name: p.annotation for p in parameters if p.default is not p.empty}
    options = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in types:
            known = ", ".join(types) or "none"
            raise ValueError(f"unknown setting {name}; the query has: {known}")
        read = next(iter(get_args(types[name])), types[name])
        try:
            options[name] = (text or None) if read is str else read(text)
        except (ValueError, ArithmeticError) as error:
            raise ValueError(f"{name} must be a number, not {text!r}") from error
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the queries and jobs.").set_defaults(
        command=None
    )

    def add(command: Callable) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command)
        sub.add_argument("--show", type=int, metavar="ROWS", help="rows to print")
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return sub

    def add_edition(sub: argparse.ArgumentParser, purpose: str) -> None:
        names = tuple(name.upper() for name in EDITION_COLUMNS)
        sub.add_argument("--edition", type=int, nargs=2, metavar=names, help=purpose)

    run, report, sql, export, plain_load, build, refresh = map(
        add, (_run, _report, _sql, _export, _load, _build, _refresh)
    )
    run.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from 'list'"
    )
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    add_edition(run, "show only this tournament")
    for sub in (run, report, sql, export):
        sub.add_argument("data_dir", help="a folder of Parquet tables, or a warehouse")
    for name in EDITION_COLUMNS:
        report.add_argument(name, type=int)
    sql.add_argument("statement")
    export.add_argument("csv_dir", help="a new folder for the files")
    for sub in (plain_load, build, refresh):
        sub.add_argument("csv_dir", help="the folder with the ten CSV files")
        sub.add_argument("target", help="the folder to keep the tables in")
        add_edition(
            sub, "for files that cover one tournament and lack these two columns"
        )
    for sub in (build, refresh):
        sub.add_argument("--fixes", help="corrections, as CSV or Parquet")
        sub.add_argument(
            "--history", help="benchmarks of earlier editions, as CSV or Parquet"
        )
    return parser
