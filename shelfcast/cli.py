"""Retail demand forecasting on Spark."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import discover_jobs
from shelfcast.models.learners import Boosting
from shelfcast.plans.experiment import (
    GROUP_COLUMNS,
    ExperimentConfig,
    run_experiment_end_to_end,
)
from shelfcast.plans.forecasting import RunLog, forecast, train
from shelfcast.plans.ingest import SIDE_TABLES, ingest_sales_files, ingest_tables
from shelfcast.session import build_session
from shelfcast.settings import FeatureSettings, FoldSettings, ColumnRoles
from shelfcast.sources.tables import SCHEMAS, write_table

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    args.handler(build_session(), args).show(args.show, truncate=40)


def _run_job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the listed jobs with its default settings."""
    job = discover_jobs()[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.data_dir, output_dir=args.output_dir)
    result_df = job(spark, args.data_dir)
    return (
        write_table(result_df, args.output_dir, args.job)
        if args.output_dir
        else result_df
    )


def _ingest_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load sales CSV files into a typed table, quarantining invalid rows."""
    return ingest_sales_files(spark, args.csv_path, args.output_dir, args.publish)


def _ingest_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert clean <table>.csv files to the Parquet tables that the jobs read."""
    return ingest_tables(
        spark, args.csv_dir, args.output_dir, args.tables, not args.no_line_breaks
    )


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and save the demand model."""
    column_roles = ColumnRoles(args.unit_column, args.date_column, args.value_column)
    feature_settings = FeatureSettings(
        column_roles, args.horizon, tuple(args.windows), tuple(args.exclude)
    )
    boosting = Boosting(args.rounds, args.depth, args.seed, args.step_size)
    run_log = RunLog(args.run_log, args.tag) if args.run_log else None
    return train(
        spark, args.history, args.model_dir, feature_settings, boosting, run_log
    )


def _forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast the coming days with a saved model and write the result as CSV."""
    return forecast(
        spark, args.history, args.model_dir, args.output_dir, args.run_date, args.clean
    )


def _experiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backtest boosted trees against a random forest, resuming from any saved stages."""
    shared_params = {"max_depth": args.depth, "seed": args.seed}
    config = ExperimentConfig(
        group=args.group,
        horizons=tuple(args.horizons),
        folds=FoldSettings(
            args.test_start, args.fold_dates, args.train_days, args.gap_days
        ),
        boosting=replace(
            ExperimentConfig.boosting,
            rounds=args.rounds,
            step_size=args.step_size,
            **shared_params,
        ),
        forest=replace(ExperimentConfig.forest, trees=args.trees, **shared_params),
    )
    return run_experiment_end_to_end(spark, args.data_dir, args.output_dir, config)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` accepts.")

    def add_command(
        name: str, handler: Handler, *path_args: str
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser.add_argument

    add_arg = add_command("run", _run_job)
    add_arg("job", choices=discover_jobs(), metavar="job")
    add_arg("data_dir")
    add_arg("--output-dir", help="where to store the result")

    add_arg = add_command("ingest-sales", _ingest_sales, "csv_path", "output_dir")
    add_arg(
        "--publish",
        action="store_true",
        help="make the valid rows the folder's daily_sales",
    )

    add_arg = add_command("ingest-tables", _ingest_tables, "csv_dir", "output_dir")
    add_arg("--tables", nargs="+", choices=SCHEMAS, default=SIDE_TABLES)
    add_arg(
        "--no-line-breaks",
        action="store_true",
        help="no value spans lines, so files may be split",
    )

    add_arg = add_command("train", _train, "history", "model_dir")
    add_arg("--unit-column", default=ColumnRoles.unit)
    add_arg("--date-column", default=ColumnRoles.date)
    add_arg("--value-column", default=ColumnRoles.value)
    add_arg("--horizon", type=int, default=FeatureSettings.horizon)
    add_arg("--windows", type=int, nargs="+", default=FeatureSettings.windows)
    add_arg(
        "--exclude",
        nargs="*",
        default=FeatureSettings.excluded,
        help="features to leave out",
    )
    add_arg("--rounds", type=int, default=Boosting.rounds)
    add_arg("--depth", type=int, default=Boosting.max_depth)
    add_arg("--seed", type=int, default=Boosting.seed)
    add_arg("--step-size", type=float, default=Boosting.step_size)
    add_arg("--run-log", help="Parquet table to append a record of this run to")
    add_arg("--tag", default="", help="free text for that record")

    add_arg = add_command("forecast", _forecast, "history", "model_dir", "output_dir")
    add_arg("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    add_arg("--clean", action="store_true", help="give whole numbers of 0 or more")

    add_arg = add_command("experiment", _experiment, "data_dir", "output_dir")
    add_arg(
        "--group",
        choices=GROUP_COLUMNS,
        default=ExperimentConfig.group,
        help="fit a model per value of this",
    )
    add_arg("--horizons", type=int, nargs="+", default=ExperimentConfig.horizons)
    add_arg("--test-start", type=dt.date.fromisoformat, default=FoldSettings.test_start)
    add_arg("--fold-dates", type=int, default=FoldSettings.fold_dates)
    add_arg("--train-days", type=int, default=FoldSettings.train_days)
    add_arg("--gap-days", type=int, default=FoldSettings.gap_days)
    add_arg("--rounds", type=int, default=ExperimentConfig.boosting.rounds)
    add_arg("--step-size", type=float, default=ExperimentConfig.boosting.step_size)
    add_arg("--trees", type=int, default=ExperimentConfig.forest.trees)
    add_arg("--depth", type=int, default=ExperimentConfig.boosting.max_depth)
    add_arg("--seed", type=int, default=ExperimentConfig.boosting.seed)
    return parser
