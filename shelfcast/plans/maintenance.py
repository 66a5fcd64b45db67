"""Incrementally update the history, feature and forecast tables with corrections and new runs.

Each job creates its table on the first run and updates it on later runs with the same ``output_dir``.
Jobs are idempotent and safe to rerun after an interruption. An update reads only the affected month
partitions and writes only changed rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.features import (
    Features,
    featurize,
    labels,
    lags,
    rolling_means,
    year_ago,
)
from shelfcast.operators.history import daily_history, history_series
from shelfcast.operators.refresh import feature_changes, with_presence_flags
from shelfcast.operators.series import observed_months
from shelfcast.operators.updates import (
    DAY_KEY,
    FORECAST_KEY,
    FORECAST_ORDER,
    UPDATE_ORDER,
    find_rows_to_upsert,
    latest_forecasts,
    latest_updates,
    sum_by_keys,
)
from shelfcast.settings import FeatureSettings
from shelfcast.sources.folders import checkpoint, join_path, resolve_output_folder
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.tables import SCHEMAS, read_table


def merge_history_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving records, corrections and deletes into the stored daily history.

    ``update_id`` identifies the update that set a day's total, and is null if it was never updated.
    """
    history = _load_history_table(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    _upsert_history(history, read_table(spark, data_dir, "history_updates"))
    return _read_active_rows(history).select(*DAY_KEY, "unit_sales", "update_id")


def refresh_features_after_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the history updates, then incrementally refresh the stored feature table.

    The table tracks the last history version it processed, so it also picks up updates that were
    merged by another job or by an interrupted run.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = _load_history_table(spark, data_dir, folder)
    features = _build_incremental_features()
    numeric_fields = ", ".join(
        f"{name} DOUBLE" for name in ("unit_sales", *features.columns)
    )
    schema = f"unit_id STRING, date DATE, {numeric_fields}"
    table = KeyedTable(
        spark, join_path(folder, "features"), schema, DAY_KEY, by_month=True
    )
    if not table.exists():
        _refresh_feature_table(table, history, features)

    _upsert_history(history, read_table(spark, data_dir, "history_updates"))
    _refresh_feature_table(table, history, features)
    return _read_active_rows(table)


def upsert_latest_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest finite forecast for each unit, date and model.

    The initial load covers all runs except the latest, which is then upserted like any later batch.
    An older run never overwrites a newer one, so out-of-order and duplicate runs are safe.
    """
    path = join_path(resolve_output_folder(spark, output_dir), "latest_forecasts")
    table = KeyedTable(
        spark,
        path,
        SCHEMAS["forecast_log"],
        FORECAST_KEY,
        latest_forecasts,
        by_month=True,
    )
    runs = read_table(spark, data_dir, "forecast_log")
    if not table.exists():
        is_earlier_run = F.col("run_date") < runs.agg(F.max("run_date")).first()[0]
        table.replace(latest_forecasts(runs.where(is_earlier_run)))
        runs = runs.where(~is_earlier_run)
    existing = table.read(observed_months(runs))
    _merge_if_not_empty(
        table,
        find_rows_to_upsert(
            latest_forecasts(runs), existing, FORECAST_KEY, FORECAST_ORDER
        ),
    )
    return table.read()


def _load_history_table(spark: SparkSession, data_dir: str, folder: str) -> KeyedTable:
    """Return the history table, initializing it from ``unit_history`` if it does not exist.

    Initial rows have a null ``posted_at``, so any update takes precedence over them.
    ``days`` is the row count delta: 1 for an insert, -1 for a delete and 0 otherwise.
    """
    schema = f"{SCHEMAS['history_updates']}, days INT"
    table = KeyedTable(
        spark,
        join_path(folder, "history"),
        schema,
        DAY_KEY,
        latest_updates,
        by_month=True,
    )
    if not table.exists():
        table.replace(
            daily_history(read_table(spark, data_dir, "unit_history")).withColumn(
                "days", F.lit(1)
            )
        )
    return table


def _upsert_history(history: KeyedTable, updates: DataFrame) -> None:
    upserts = find_rows_to_upsert(
        latest_updates(updates),
        history.read(observed_months(updates)),
        DAY_KEY,
        UPDATE_ORDER,
    )
    is_active, was_active = (
        F.col(name).isNotNull().cast("int")
        for name in ("unit_sales", "replaced.unit_sales")
    )
    _merge_if_not_empty(history, upserts.withColumn("days", is_active - was_active))


def _merge_if_not_empty(table: KeyedTable, upserts: DataFrame) -> None:
    upserts = checkpoint(upserts.drop("replaced"))
    if not upserts.isEmpty():
        table.merge(upserts)


def _refresh_feature_table(
    table: KeyedTable, history: KeyedTable, features: Features
) -> None:
    """Sync the features to the history's version, rebuilding them if the change log is unavailable."""
    version = history.version()
    changes = history.changes_since(table.last_batch())
    if table.last_batch() == version:
        return
    day_counts = {key: _count_days_by(key, history) for key in DAY_KEY}
    if changes is None:
        calendar = day_counts["date"].where(F.col("days") > 0).select("date")
        table.replace(
            featurize(
                history_series(_read_active_rows(history), calendar=calendar), features
            ),
            version,
        )
    else:
        units, dates = (
            with_presence_flags(day_counts[key], changes, key) for key in DAY_KEY
        )
        table.merge(
            feature_changes(
                partial(_read_active_rows, history), changes, units, dates, features
            ),
            version,
        )


def _count_days_by(key: str, history: KeyedTable) -> DataFrame:
    """Count active history rows per unit or date, using a small, incrementally updated aggregate table."""
    schema = f"{key} {'DATE' if key == 'date' else 'STRING'}, days BIGINT"
    table = KeyedTable(
        history.spark,
        f"{history.path}_days_per_{key}",
        schema,
        [key],
        sum_by_keys([key]),
    )
    if table.last_batch() != history.version():
        changes = history.changes_since(table.last_batch())
        if changes is None:
            table.replace(
                _read_active_rows(history).groupBy(key).agg(F.count("*").alias("days")),
                history.version(),
            )
        else:
            table.merge(changes.select(key, "days"), history.version())
    return table.read()


def _build_incremental_features() -> Features:
    means = rolling_means(FeatureSettings.windows)
    return (
        lags([1, 7, 14])
        + year_ago(radius=0)
        + means
        + labels([FeatureSettings.horizon])
    )


def _read_active_rows(table: KeyedTable, months: list[int] | None = None) -> DataFrame:
    """Read the table, or only the given months, excluding tombstones for deleted days."""
    return table.read(months).where(F.col("unit_sales").isNotNull())
