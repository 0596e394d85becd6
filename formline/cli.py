"""Command-line interface for running a single stage, the full pipeline, or a named query."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formline.catalog import (
    QUERY_PACKAGES,
    get_package_queries,
    get_named_queries,
    get_query_description,
)
from formline.functions.dates import get_today_cutoff
from formline.matches.nfl import create_nfl_teams_df
from formline.models.boosting import Boosting
from formline.plans.all_stages import run_all_stages
from formline.plans.forecast import forecast_games
from formline.plans.ingest import ingest_matches
from formline.plans.report import forecast_report
from formline.schemas import TABLE_SCHEMAS
from formline.session import build_session
from formline.settings import SEASON_COUNT
from formline.sources.csv_files import read_csv


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formline").setLevel(logging.INFO)
    options.command(options)


def _ingest(options: Namespace) -> None:
    """Turn stored pages into the match table."""
    pages = build_session().read.parquet(options.pages)
    ingest_matches(pages, options.output, options.last_season, options.seasons)


def _forecast(options: Namespace) -> None:
    """Predict the box score of every game after the cutoff."""
    spark = build_session()
    matches = _read_parquet_or_csv_path(spark, options.matches)
    teams = _read_teams(spark, options.teams)
    forecast_games(
        matches, teams, options.output, options.cutoff, _build_boosting_params(options)
    )


def _report(options: Namespace) -> None:
    """Write the data of the five forecast charts."""
    spark = build_session()
    forecast_report(
        spark, _read_parquet_or_csv_path(spark, options.forecasts), options.output
    )


def _run(options: Namespace) -> None:
    """Ingest, forecast and report, resuming a stopped run."""
    spark = build_session()
    summary_df = run_all_stages(
        spark.read.parquet(options.pages),
        _read_teams(spark, options.teams),
        options.output,
        options.last_season,
        options.cutoff,
        options.seasons,
        _build_boosting_params(options),
        options.start_over,
    )
    summary_df.show()


def _run_query(options: Namespace) -> None:
    """Run a named query on a data folder."""
    result_df = get_named_queries()[options.name](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(_: Namespace) -> None:
    """List the named queries."""
    for package in QUERY_PACKAGES:
        print(f"{package}:")
        for name, query in get_package_queries(package).items():
            print(f"  {name}: {get_query_description(query)}")


def _read_parquet_or_csv_path(spark: SparkSession, path: str) -> DataFrame | str:
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else path


def _read_teams(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return create_nfl_teams_df(spark)
    teams = _read_parquet_or_csv_path(spark, path)
    return (
        read_csv(spark, path, TABLE_SCHEMAS["team_names"])
        if isinstance(teams, str)
        else teams
    )


def _build_boosting_params(options: Namespace) -> Boosting:
    return Boosting(
        **{field.name: getattr(options, field.name) for field in fields(Boosting)}
    )


def _build_parser() -> ArgumentParser:
    today = get_today_cutoff()
    output_args, crawl_args, model_args = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    output_args.add_argument(
        "--output", required=True, help="folder in which to write the datasets"
    )
    crawl_args.add_argument("--pages", required=True, help="stored pages, as Parquet")
    crawl_args.add_argument(
        "--last-season", type=int, default=today.year, help="default: this year"
    )
    crawl_args.add_argument(
        "--seasons", type=int, default=SEASON_COUNT, help="default: %(default)s"
    )
    model_args.add_argument(
        "--teams", help="the dictionary of codes and names; default: the NFL's"
    )
    model_args.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=today,
        help="default: today in New York",
    )
    for field in fields(Boosting):
        flag = f"--{field.name.replace('_', '-')}"
        default = field.default
        model_args.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )

    parser = ArgumentParser(
        prog="formline",
        description="Paths ending in .parquet are Parquet; others are headed CSV.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("ingest", _ingest, crawl_args, output_args)
    forecast_parser = add_command("forecast", _forecast, model_args, output_args)
    forecast_parser.add_argument("--matches", required=True, help="the match table")
    report_parser = add_command("report", _report, output_args)
    report_parser.add_argument("--forecasts", required=True, help="the forecasts")
    run_parser = add_command("run", _run, crawl_args, model_args, output_args)
    run_parser.add_argument(
        "--start-over", action="store_true", help="repeat the finished stages too"
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder for the result; default: show it"
    )
    add_command("list", _list_queries)
    return parser
