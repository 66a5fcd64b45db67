"""Item, store and traffic enrichment, and the feature matrix built from item, store and holiday data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_parts
from shelfcast.operators.days import aggregate_daily
from shelfcast.operators.features import Features, evaluate, labels, sales_features
from shelfcast.operators.holidays import with_holiday_count, with_holiday_distances
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.series import series_calendar, to_panel

CATEGORIES = ("family", "class", "city", "state", "type")


def with_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``family`` and ``class``. Rows with no matching product are kept, with nulls in both."""
    return lookup_join(df, products.select("item_nbr", "family", "class"), ["item_nbr"])


def with_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``city``, ``state``, ``type`` and ``cluster``. Rows with no matching store are dropped."""
    return lookup_join(df, stores, ["store_nbr"], "inner")


def with_cluster(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``cluster``. Rows for stores without a cluster are dropped."""
    store_clusters = stores.where(F.col("cluster").isNotNull()).select(
        "store_nbr", "cluster"
    )
    return lookup_join(df, store_clusters, ["store_nbr"], "inner")


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return the maximum transaction count per store and date, treating repeated rows as duplicates."""
    return aggregate_daily(transactions, ["store_nbr"], {"transactions": F.max})


def store_traffic(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions and add ``transactions_change``, the ratio to the store's previous count."""
    previous_count = F.lag("transactions").over(
        Window.partitionBy("store_nbr").orderBy("date")
    )
    change_ratio = F.try_divide("transactions", previous_count)
    return deduplicate_transactions(transactions).withColumn(
        "transactions_change", change_ratio
    )


def filter_stores_with_sales(df: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the rows whose store appears in ``sales``."""
    return lookup_join(
        df, sales.select("store_nbr").distinct(), ["store_nbr"], "left_semi"
    )


def enriched_features(
    series: DataFrame,
    events: DataFrame,
    windows: Sequence[int],
    horizons: Sequence[int],
) -> DataFrame:
    """Expand the series into a panel with holiday, calendar and past sales features and one label per horizon.

    Holidays are joined before the feature columns are added, while the rows are still narrow.
    """
    features = (
        Features(calendar_parts("date")) + sales_features(windows) + labels(horizons)
    )
    panel = with_holiday_count(to_panel(series, features.spans), events)
    return evaluate(
        with_holiday_distances(panel, series_calendar(series), events),
        features,
        "is_holiday",
    )
