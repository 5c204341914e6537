"""Command-line interface for running the main jobs and named queries."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import BoostingSettings, PanelSettings
from shelfcast.errors import InputError
from shelfcast.model.boosting import read_model_config
from shelfcast.model.features import CATEGORICAL_COLUMNS
from shelfcast.operators.snapshots import latest_snapshots, snapshots_to_score
from shelfcast.operators.splits import HOLDOUT, TRAIN
from shelfcast.plans.cycle import run_cycle
from shelfcast.plans.end_to_end import predict_holdout_from_export
from shelfcast.plans.forecast import forecast_days, update_risk_dates
from shelfcast.plans.months import train_on_months
from shelfcast.plans.preprocess import PreparedMonth, preprocess_export
from shelfcast.plans.saved_runs import refit_run, score_from_run
from shelfcast.plans.train import train_from_splits
from shelfcast.queries.catalogue import get_all_queries
from shelfcast.session import build_session
from shelfcast.sources.csv_export import CsvLayout, read_inventory_csv

Arguments = argparse.Namespace


def _build_panel_settings(args: Arguments) -> PanelSettings:
    return PanelSettings(
        series=tuple(args.series),
        cutoff=args.cutoff,
        holidays=tuple(args.holidays),
        windows=tuple(args.windows),
        exclude_always_zero=not args.keep_always_zero,
    )


def _build_boosting_settings(args: Arguments) -> BoostingSettings:
    return BoostingSettings(
        *(getattr(args, field.name) for field in fields(BoostingSettings))
    )


def _build_csv_layout(args: Arguments) -> CsvLayout:
    return CsvLayout(
        rename=dict(args.rename),
        missing=args.missing,
        date_format=args.date_format,
        multiline=args.multiline,
    )


def _read_panel(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.csv:
        return read_inventory_csv(spark, args.input, _build_csv_layout(args))
    return spark.read.parquet(args.input)


def _read_snapshots(spark: SparkSession, args: Arguments) -> DataFrame:
    panel = _read_panel(spark, args)
    if args.feed:
        return snapshots_to_score(panel, spark.read.parquet(args.feed), args.days)
    return latest_snapshots(panel, read_model_config(spark, args.model).panel.series)


def _preprocess(spark: SparkSession, args: Arguments) -> None:
    """Turn a CSV export into training and hold-out tables and always-zero lists."""
    settings = _build_panel_settings(args)
    print(
        preprocess_export(
            spark, args.input, args.output, settings, _build_csv_layout(args)
        )
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate, fit, evaluate and save a model on what preprocessing wrote."""
    month = PreparedMonth(spark, args.input)
    split_paths = month.split_path(TRAIN), month.split_path(HOLDOUT)
    settings = (
        _build_boosting_settings(args),
        month.settings(),
        args.categorical,
        args.validate,
    )
    run_record = train_from_splits(spark, *split_paths, args.output, *settings)
    run_record.show(vertical=True, truncate=False)


def _train_months(spark: SparkSession, args: Arguments) -> None:
    """Train one model on several Parquet tables, each of inventory rows or of raw export lines."""
    monthly_dfs = [spark.read.parquet(path) for path in (args.input, *args.earlier)]
    run_record = train_on_months(
        monthly_dfs,
        args.output,
        _build_panel_settings(args),
        _build_boosting_settings(args),
    )
    run_record.show(vertical=True, truncate=False)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score the rows after a saved run's cut-off, with that run's own settings."""
    score_from_run(args.saved_run, _read_panel(spark, args), args.output).show()


def _refit(spark: SparkSession, args: Arguments) -> None:
    """Train a saved run's model again, with that run's own settings."""
    refit_run(args.saved_run, _read_panel(spark, args), args.output).show()


def _run_end_to_end(spark: SparkSession, args: Arguments) -> None:
    """Go from a CSV export to hold-out predictions, resuming after a stop."""
    settings = (
        _build_panel_settings(args),
        _build_boosting_settings(args),
        _build_csv_layout(args),
    )
    predict_holdout_from_export(spark, args.input, args.output, *settings).show()


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Score days of an inventory table into daily CSV folders."""
    snapshots = _read_snapshots(spark, args)
    forecast_days(snapshots, args.model, args.lists, args.days, args.output).show()


def _run_forecast_cycle(spark: SparkSession, args: Arguments) -> None:
    """Log the forecasts of some days, raise their alerts and revise the weekly errors."""
    model_args = args.model, args.lists, args.run_id
    run_cycle(
        _read_snapshots(spark, args), *model_args, args.days, args.output
    ).weekly_errors.show()


def _update_risk_dates(spark: SparkSession, args: Arguments) -> None:
    """Update the table of expected stock-out dates from an inventory table."""
    update_risk_dates(
        _read_panel(spark, args), args.model, args.lists, args.output
    ).show()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of input tables."""
    result = get_all_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    defaults = PanelSettings()
    parse_date = date.fromisoformat
    panel_parser = argparse.ArgumentParser(add_help=False)
    panel_parser.add_argument(
        "--series", nargs="+", default=defaults.series, help="series key columns"
    )
    panel_parser.add_argument(
        "--cutoff", type=parse_date, default=defaults.cutoff, help="last training day"
    )
    panel_parser.add_argument(
        "--holidays", nargs="*", type=parse_date, default=defaults.holidays
    )
    panel_parser.add_argument(
        "--windows", nargs="+", type=int, default=defaults.windows
    )
    panel_parser.add_argument("--keep-always-zero", action="store_true")

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("OLD", "NEW")
    )
    csv_parser.add_argument(
        "--missing", default=CsvLayout.missing, help="text of a missing value"
    )
    csv_parser.add_argument("--date-format", help="for example M/d/yyyy")
    csv_parser.add_argument(
        "--multiline", action="store_true", help="fields can hold line breaks"
    )

    boosting_parser = argparse.ArgumentParser(add_help=False)
    for field in fields(BoostingSettings):
        boosting_parser.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )

    table_parser = argparse.ArgumentParser(add_help=False, parents=[csv_parser])
    table_parser.add_argument(
        "--csv", action="store_true", help="the input is CSV instead of Parquet"
    )

    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument("--model", required=True, help="folder of a saved model")
    model_parser.add_argument(
        "--lists", required=True, help="always-zero key table or JSON lists"
    )

    saved_run_parser = argparse.ArgumentParser(add_help=False)
    saved_run_parser.add_argument(
        "--saved-run", required=True, help="folder that training wrote"
    )

    days_parser = argparse.ArgumentParser(add_help=False)
    days_parser.add_argument(
        "--feed", help="Parquet table of later snapshots and corrections"
    )
    days_parser.add_argument("--days", nargs="+", type=parse_date, required=True)

    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Stock-out forecasting on Spark"
    )
    parser.add_argument(
        "--master", help="for example local[8]; leave out under spark-submit"
    )
    parser.add_argument("--memory", help="JVM heap of a local run, for example 8g")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.add_argument("--input", required=True)
        subparser.add_argument("--output", required=handler is not _run_query)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("preprocess", _preprocess, csv_parser, panel_parser)
    train_parser = add_command("train", _train, boosting_parser)
    train_parser.add_argument(
        "--categorical",
        nargs="*",
        default=CATEGORICAL_COLUMNS,
        help="unordered columns",
    )
    train_parser.add_argument(
        "--validate", action=argparse.BooleanOptionalAction, default=True
    )
    add_command(
        "end-to-end", _run_end_to_end, csv_parser, panel_parser, boosting_parser
    )
    months_parser = add_command(
        "train-months", _train_months, panel_parser, boosting_parser
    )
    months_parser.add_argument(
        "--earlier", nargs="*", default=[], help="tables of further months"
    )
    add_command("score", _score, saved_run_parser, table_parser)
    add_command("refit", _refit, saved_run_parser, table_parser)
    add_command("forecast", _forecast, model_parser, table_parser, days_parser)
    add_command(
        "cycle", _run_forecast_cycle, model_parser, table_parser, days_parser
    ).add_argument("--run-id", type=int, required=True)
    add_command("risk-dates", _update_risk_dates, model_parser, table_parser)
    add_command("query", _run_query).add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, memory=args.memory
    )
    try:
        args.run(spark, args)
    except (InputError, AnalysisException) as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0
