"""Data profiling and quality checks for the input tables, to review before modelling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import finite_or_null, finite_sum, is_finite, unit_key
from shelfcast.operators.distribution import (
    DECILES,
    QUARTILES,
    describe_by_group,
    sketch_percentiles,
)
from shelfcast.operators.enrichment import (
    filter_stores_with_sales,
    deduplicate_transactions,
)
from shelfcast.operators.histograms import BINS, date_histogram
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.profiling import missing_values, rows_per_key
from shelfcast.operators.sales import UNIT, drop_returns, is_demand
from shelfcast.operators.series import date_array, observed_dates
from shelfcast.plans.inputs import read_demand
from shelfcast.sources.tables import read_table

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw sales in one row: row counts, missing values, returns, duplicate keys and coverage.

    Coverage and total sales include only valid rows, which have a finite, non-negative quantity.
    """
    sales = read_table(spark, data_dir, "daily_sales")
    quantity = F.col("unit_sales")
    counts = {
        "raw_rows": F.count("*"),
        "missing_rows": F.count_if(finite_or_null(quantity).isNull()),
        "return_rows": F.count_if(is_finite(quantity) & (quantity < 0)),
        "repeated_keys": (F.count("*") > 1).cast("long"),
        "kept_rows": F.count_if(is_demand()),
    }
    metrics = {**counts, "total_sales": F.sum(F.when(is_demand(), quantity))}
    unit_metrics = (
        sales.groupBy(*UNIT, "date")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy(*UNIT)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    has_valid_rows = F.col("kept_rows") > 0
    summary = unit_metrics.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics),
        F.count_distinct(F.when(has_valid_rows, F.col("item_nbr"))).alias("n_items"),
        F.count_distinct(F.when(has_valid_rows, F.col("store_nbr"))).alias("n_stores"),
        F.count_if(has_valid_rows).alias("n_units"),
    )
    return summary.withColumn(
        "dates", date_array(observed_dates(drop_returns(sales)))
    ).select(
        *counts,
        F.array_min("dates").alias("first_date"),
        F.array_max("dates").alias("last_date"),
        F.size("dates").cast("long").alias("n_dates"),
        *("n_items", "n_stores", "n_units", "total_sales"),
    )


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sales rows per (item, store, date) key, to check key uniqueness."""
    return rows_per_key(read_table(spark, data_dir, "daily_sales"), [*UNIT, "date"])


def describe_unit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for all finite sales quantities, including returns."""
    sales = read_table(spark, data_dir, "daily_sales")
    return describe_by_group(sales.where(is_finite("unit_sales")), [], "unit_sales")


def missing_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's missing rate, and each boolean's true rate, for the time series tables."""
    table_names = ("daily_sales", "store_transactions", "oil_prices", "holiday_events")
    return missing_values(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def sales_date_histogram(
    spark: SparkSession, data_dir: str, bins: int = BINS
) -> DataFrame:
    """Count sales rows per date bin to show growth and gaps in the data."""
    return date_histogram(read_demand(spark, data_dir), bins)


def sales_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first raw sales rows by unit and date. Each task retains at most ``rows`` rows."""
    sort_cols = ["unit_id", "date", "id"]
    sales = read_table(spark, data_dir, "daily_sales").withColumn("unit_id", unit_key())
    preview = sales.select(*sort_cols, "unit_sales").orderBy(sort_cols).limit(rows)
    return preview.select(
        F.row_number().over(Window.orderBy(sort_cols)).alias("position"), "*"
    )


def unmatched_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item and store keys with no dimension row. In joins, their sales get nulls or are dropped."""
    unit_totals = (
        read_table(spark, data_dir, "daily_sales")
        .groupBy(*UNIT)
        .agg(
            F.count("*").alias("n_rows"), finite_sum("unit_sales").alias("total_sales")
        )
    )

    def find_unmatched(dimension: str, table: str, key: str) -> DataFrame:
        unmatched = lookup_join(
            unit_totals,
            read_table(spark, data_dir, table).select(key),
            [key],
            "left_anti",
        )
        return unmatched.groupBy(
            F.lit(dimension).alias("dimension"), F.col(key).alias("missing_key")
        ).agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_units"),
            F.sum("total_sales").alias("total_sales"),
        )

    return find_unmatched("item", "products", "item_nbr").union(
        find_unmatched("store", "stores", "store_nbr")
    )


def describe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and the null rate of daily transaction counts for stores with sales."""
    transactions = filter_stores_with_sales(
        deduplicate_transactions(read_table(spark, data_dir, "store_transactions")),
        read_table(spark, data_dir, "daily_sales"),
    )
    missing_share = transactions.agg(
        F.avg(F.col("transactions").isNull().cast("int"))
    ).scalar()
    return describe_by_group(transactions, [], "transactions", QUARTILES).withColumn(
        "missing_share", missing_share
    )


def approx_sales_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's sales deciles using quantile sketches."""
    return sketch_percentiles(
        read_demand(spark, data_dir), ["item_nbr"], "unit_sales", DECILES
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct items, stores and units with sales per month, and cumulative distinct units.

    The cumulative count unions the monthly HLL sketches, so its window has only one row per month.
    """
    sketch_cols = {
        "n_items": "item_nbr",
        "n_stores": "store_nbr",
        "n_units": F.xxhash64(*UNIT),
    }
    monthly_sketches = (
        read_demand(spark, data_dir)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_cols.items()
            ),
        )
    )
    cumulative_sketch = F.hll_union_agg("n_units").over(Window.orderBy("year", "month"))
    return monthly_sketches.withColumn("units_to_date", cumulative_sketch).withColumns(
        {name: F.hll_sketch_estimate(name) for name in (*sketch_cols, "units_to_date")}
    )
