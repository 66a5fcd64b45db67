"""Cold-start forecasts for newly listed units, which have too little history for the tree models.

A new unit is forecast from its peers: established units with recent sales. Their daily sales rate
is estimated across all stores, refined by family, class and item, then scaled by store cluster and
store. Each level is shrunk toward the previous one, more strongly when it has few peers. The unit's
own sales gain weight as its history grows, and the family's weekday seasonality is applied last.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import unit_key
from shelfcast.operators.enrichment import with_products
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.sales import UNIT
from shelfcast.operators.series import date_array, last_dates, observed_dates
from shelfcast.settings import require
from shelfcast.sources.folders import checkpoint

ITEM_LEVELS = ("family", "class", "item_nbr")
STORE_LEVELS = ("cluster", "store_nbr")


@dataclass(frozen=True)
class NewUnitSettings:
    """A unit is new if its first sale was fewer than ``max_age_days`` days before the latest date.

    Rates are computed over the last ``recent_dates`` dates. As a prior, the coarser level's estimate
    has the weight of ``prior_peers`` peers, and the peer rate that of ``prior_days`` days of own sales.
    """

    max_age_days: int = 91
    recent_dates: int = 28
    horizon: int = 7
    prior_peers: float = 3.0
    prior_days: float = 2.0

    def __post_init__(self) -> None:
        require(
            min(self.max_age_days, self.recent_dates, self.horizon) >= 1,
            "lengths start at 1",
        )
        require(
            min(self.prior_peers, self.prior_days) > 0, "prior weights must be positive"
        )


def forecast_from_peers(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    settings: NewUnitSettings = NewUnitSettings(),
) -> DataFrame:
    """Return one row per new unit and forecast date, with the prediction and its underlying rates.

    Items and stores missing from the dimension tables are forecast from the levels available for them.
    """
    enriched_df = with_products(_recent_unit_rates(sales, settings), products)
    units = checkpoint(
        lookup_join(enriched_df, stores.select("store_nbr", "cluster"), ["store_nbr"])
    )
    is_new = F.datediff("origin", "first_date") < settings.max_age_days
    units = units.withColumn(
        "peer_value", F.when(~is_new & (F.col("own_rate") > 0), F.col("own_rate"))
    )

    global_rate = units.agg(F.coalesce(F.avg("peer_value"), F.avg("own_rate"))).scalar()
    by_item = _refine_estimates(
        units.withColumn("estimate", global_rate), ITEM_LEVELS, settings.prior_peers
    )
    normalized_df = checkpoint(
        by_item.withColumnRenamed("estimate", "item_rate")
    ).withColumns(
        {"peer_value": F.col("peer_value") / F.col("item_rate"), "estimate": F.lit(1.0)}
    )
    by_store = _refine_estimates(normalized_df, STORE_LEVELS, settings.prior_peers)

    peer_rate = F.col("item_rate") * F.col("estimate")
    own_days = F.col("own_days")
    prior_days = settings.prior_days
    blended_rate = (F.col("own_rate") * own_days + peer_rate * prior_days) / (
        own_days + prior_days
    )
    forecast_dates = F.sequence(F.col("origin") + 1, F.col("origin") + settings.horizon)
    forecast_df = by_store.where(is_new).withColumn("date", F.explode(forecast_dates))
    return _with_weekday_factor(forecast_df, units, settings.prior_peers).select(
        unit_key().alias("unit_id"),
        *UNIT,
        "first_date",
        "date",
        "own_days",
        "own_rate",
        peer_rate.alias("peer_rate"),
        (blended_rate * F.col("factor")).alias("prediction"),
    )


def _recent_unit_rates(sales: DataFrame, settings: NewUnitSettings) -> DataFrame:
    """Return each unit's first sale date and its overall and weekday rates over the recent dates since."""
    date = F.col("date")
    recent_dates = date_array(last_dates(observed_dates(sales), settings.recent_dates))
    df = sales.withColumn(
        "weekday", F.when(date >= F.get(recent_dates, 0), F.weekday(date))
    )
    weekday_sums = [
        F.sum(F.when(F.col("weekday") == day, F.col("unit_sales")).otherwise(0.0))
        for day in range(7)
    ]
    units = (
        df.groupBy(*UNIT)
        .agg(
            F.min(date).alias("first_date"),
            F.array(*weekday_sums).alias("sums"),
            sum(weekday_sums).alias("total"),
        )
        .withColumn("recent", recent_dates)
        .withColumn(
            "listed", F.filter("recent", lambda day: day >= F.col("first_date"))
        )
    )
    weekday_rates = F.transform(
        "sums",
        lambda total_sales, weekday: F.try_divide(
            total_sales,
            F.size(F.filter("listed", lambda day: F.weekday(day) == weekday)),
        ),
    )
    return units.select(
        *UNIT,
        "first_date",
        F.array_max("recent").alias("origin"),
        F.size("listed").alias("own_days"),
        (F.col("total") / F.size("listed")).alias("own_rate"),
        weekday_rates.alias("weekday_rates"),
    )


def _refine_estimates(
    units: DataFrame, levels: Sequence[str], prior_peers: float
) -> DataFrame:
    """At each level, replace ``estimate`` with the group's mean ``peer_value``, shrunk toward that estimate."""
    refined_df = units
    for level in levels:
        peer_stats = (
            units.dropna(subset=[level, "peer_value"])
            .groupBy(level)
            .agg(F.sum("peer_value").alias("_sum"), F.count("*").alias("_peers"))
        )
        refined_df = (
            lookup_join(refined_df, peer_stats, [level])
            .withColumn("estimate", _shrink_to_prior(F.col("estimate"), prior_peers))
            .drop("_sum", "_peers")
        )
    return refined_df


def _with_weekday_factor(
    forecast_df: DataFrame, units: DataFrame, prior_peers: float
) -> DataFrame:
    """Add ``factor``: the sales rate of the family's peers on that weekday relative to their overall rate."""
    family_stats = (
        units.dropna(subset=["peer_value"])
        .select(
            "family",
            "peer_value",
            F.posexplode("weekday_rates").alias("weekday", "rate"),
        )
        .groupBy("family", "weekday")
        .agg(
            F.sum(F.col("rate") / F.col("peer_value")).alias("_sum"),
            F.count("rate").alias("_peers"),
        )
    )
    global_factors = family_stats.groupBy("weekday").agg(
        F.try_divide(F.sum("_sum"), F.sum("_peers")).alias("factor")
    )
    forecast_df = lookup_join(
        forecast_df.withColumn("weekday", F.weekday("date")),
        global_factors,
        ["weekday"],
    )
    factor = _shrink_to_prior(F.coalesce("factor", F.lit(1.0)), prior_peers)
    return lookup_join(forecast_df, family_stats, ["family", "weekday"]).withColumn(
        "factor", factor
    )


def _shrink_to_prior(prior: Column, weight: float) -> Column:
    """Shrink the mean ``_sum / _peers`` toward the prior, which counts as ``weight`` observations."""
    return F.coalesce(
        (F.col("_sum") + weight * prior) / (F.col("_peers") + weight), prior
    )
