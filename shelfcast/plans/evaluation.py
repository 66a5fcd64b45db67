"""Jobs that evaluate the accuracy of logged forecasts.

A forecast is scored if it is finite and both its unit and its date appear in the history. Duplicates and
reruns are all included. Unless a job says otherwise, forecasts are first clipped at 0 and converted to
whole numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import accuracy
from shelfcast.operators.distribution import describe_by_group, sketch_percentiles
from shelfcast.operators.scoring import cleaned_pairs, raw_pairs, sampled_pairs
from shelfcast.sources.tables import read_table

FORECAST = ("unit_id", "date", "model", "run_date")


def forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw and cleaned forecast with its actual sales and absolute percentage error (APE)."""
    return _pairs(spark, data_dir).select(
        *FORECAST, "actual", "raw_prediction", "prediction", "ape"
    )


def raw_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three training metrics per model on the raw, uncleaned forecasts."""
    pairs = raw_pairs(*_read_log_and_history(spark, data_dir))
    return accuracy.unguarded_error_report(pairs, ["model"]).drop("actual_total")


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact APE deciles for each model."""
    return describe_by_group(_pairs(spark, data_dir), ["model"], "ape")


def monthly_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WAPE and median APE per model and calendar month, pooled across years."""
    pairs = _pairs(spark, data_dir).withColumn("month", F.month("date"))
    report = accuracy.percentage_error_report(pairs, ["model", "month"])
    return report.select("model", "month", "n", "wape", "median_ape")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th APE percentiles per model and month using quantile sketches."""
    pairs = _pairs(spark, data_dir).withColumn("month", F.month("date"))
    summary = sketch_percentiles(pairs, ["model", "month"], "ape", (10, 50, 90))
    return summary.drop("min_value", "max_value")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's overall error metrics and the medians of its monthly metrics."""
    return accuracy.model_comparison(_pairs(spark, data_dir))


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the predicted and actual sales of the forecasted units per date and model."""
    return accuracy.totals_by_date(_pairs(spark, data_dir))


def sample_unit_traces(
    spark: SparkSession, data_dir: str, units: int = 5, seed: int = 42
) -> DataFrame:
    """Return all forecasts and actuals for a deterministic sample of units, for manual inspection."""
    sampled_df = sampled_pairs(*_read_log_and_history(spark, data_dir), units, seed)
    return sampled_df.select(*FORECAST, "actual", "prediction")


def best_model_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the lowest mean absolute error for each unit."""
    return accuracy.best_models(_pairs(spark, data_dir))


def worst_forecast_units(
    spark: SparkSession, data_dir: str, units: int = 10
) -> DataFrame:
    """Return the units that contribute most to each model's error, to help prioritize improvements."""
    return accuracy.worst_units(_pairs(spark, data_dir), units)


def _read_log_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecast_log"), read_table(
        spark, data_dir, "unit_history"
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_pairs(*_read_log_and_history(spark, data_dir))
