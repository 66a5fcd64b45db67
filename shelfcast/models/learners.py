"""Gradient boosting and random forest learners, with helpers for features, partitioning and concurrency."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from py4j.java_collections import JavaArray
from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.models.slice_boosting import SliceBooster, SliceModel
from shelfcast.models.slice_forest import SliceForest
from shelfcast.operators.features import unfused
from shelfcast.settings import require
from shelfcast.sources.folders import get_shared_root

Item = TypeVar("Item")
Result = TypeVar("Result")

FEATURES_COLUMN = "features"

# MLlib rejects missing values. The sentinel is far below normal feature values, so one split isolates it.
MISSING_SENTINEL = -999.0

# Small fits mostly wait on the scheduler, so several can share a core. The cap avoids overloading the scheduler.
FITS_PER_CORE, MAX_CONCURRENT_FITS = 3, 64

CLEANUP_SECONDS = 15
_cleanup_lock = threading.Lock()


@dataclass(frozen=True)
class FitPartitioning:
    """Partitioning of the training data: one task per core, subject to the bounds on rows per task.

    Smaller partitions are not worth the scheduling overhead at every tree level, and larger ones put pressure
    on the executor cache. ``cores`` defaults to the cluster's default parallelism. MLlib samples per
    partition, so a different partitioning produces a slightly different model.

    A backtest runs each boosting fit of at most ``max_slice_rows`` rows in a single task and uses the other
    cores for concurrent fits. That task stores two bytes per feature value, compared with four in MLlib. A
    forest within the same limit splits its trees across such tasks, one for every ``max_task_rows`` rows.
    """

    min_task_rows: int = 10_000
    max_task_rows: int = 500_000
    cores: int | None = None
    max_slice_rows: int = 2_000_000

    def __post_init__(self) -> None:
        require(
            1 <= self.min_task_rows <= self.max_task_rows,
            "the bounds on a task's rows must be in order",
        )

    def deal_out(self, df: DataFrame, row_count: int, *key_cols: str) -> DataFrame:
        """Repartition by a unique key for a fit on ``row_count`` rows, and sort each partition by that key."""
        cores = self.cores or df.sparkSession.sparkContext.defaultParallelism
        max_tasks = row_count // self.min_task_rows
        min_tasks = math.ceil(row_count / self.max_task_rows)
        return df.repartition(
            max(min(max_tasks, cores), min_tasks, 1), *key_cols
        ).sortWithinPartitions(*key_cols)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error. A shorter run is an exact prefix of a longer one.

    A backtest sets ``slice_rows`` to the training row count of each fit that ``layout`` assigns a single task.
    """

    rounds: int = 2000
    max_depth: int = 6
    seed: int = 42
    step_size: float = 0.01
    max_bins: int = 32
    min_leaf_rows: int = 20
    layout: FitPartitioning = FitPartitioning()
    slice_rows: int | None = None

    def __post_init__(self) -> None:
        require(self.rounds >= 1, "boosting needs at least one tree")
        require(0 < self.step_size <= 1, "the step size is above 0 and at most 1")
        require(self.max_depth >= 0, "a tree's depth cannot be negative")
        require(self.max_bins >= 2, "a feature needs at least two bins")
        require(self.min_leaf_rows >= 1, "a leaf has at least one row")

    def fit(self, df: DataFrame, label_col: str) -> GBTRegressionModel | SliceModel:
        """Fit on the output of ``with_feature_vector``. MLlib checkpoints residuals in the shared folder."""
        if self.slice_rows:
            return SliceBooster(
                self.rounds,
                self.max_depth,
                self.seed,
                self.step_size,
                self.max_bins,
                self.min_leaf_rows,
            ).fit(df, self.slice_rows, FEATURES_COLUMN, label_col)
        get_shared_root(df.sparkSession)
        regressor = GBTRegressor(
            featuresCol=FEATURES_COLUMN,
            labelCol=label_col,
            lossType="squared",
            maxIter=self.rounds,
            stepSize=self.step_size,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )
        with frequent_cleanup(df.sparkSession):
            return regressor.fit(df)


@dataclass(frozen=True)
class Forest:
    """A random forest of bootstrapped trees, without feature subsampling.

    A backtest sets ``slice_rows`` to the training row count of each fit within ``layout.max_slice_rows``.
    """

    trees: int = 100
    max_depth: int = 4
    seed: int = 42
    max_bins: int = 32
    layout: FitPartitioning = FitPartitioning()
    slice_rows: int | None = None

    def __post_init__(self) -> None:
        require(self.trees >= 1, "a forest needs at least one tree")
        require(self.max_depth >= 0, "a tree's depth cannot be negative")
        require(self.max_bins >= 2, "a feature needs at least two bins")

    def fit(
        self, df: DataFrame, label_col: str
    ) -> RandomForestRegressionModel | SliceModel:
        """Fit on the output of ``with_feature_vector``."""
        if self.slice_rows:
            num_tasks = math.ceil(self.slice_rows / self.layout.max_task_rows)
            forest = SliceForest(
                self.trees, self.max_depth, self.seed, self.max_bins, num_tasks
            )
            return forest.fit(df, self.slice_rows, FEATURES_COLUMN, label_col)
        return RandomForestRegressor(
            featuresCol=FEATURES_COLUMN,
            labelCol=label_col,
            numTrees=self.trees,
            featureSubsetStrategy="all",
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
        ).fit(df)


Learner = Boosting | Forest


def impute(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Cast the input columns to double and replace nulls with ``MISSING_SENTINEL``."""
    return df.selectExpr(
        *(
            (
                f"coalesce(double(`{name}`), {MISSING_SENTINEL}D) AS `{name}`"
                if name in input_cols
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def with_feature_array(
    df: DataFrame, input_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and a feature array of the imputed input columns, which must not contain NaN.

    Filters on the result are pushed down ahead of the feature computation. ``VectorAssembler`` would block
    predicate pushdown because Spark treats it as nondeterministic.
    """
    first_col, *other_cols = input_cols
    arrays_df = impute(df, input_cols).select(
        *keep_cols, F.array(unfused(first_col), *other_cols).alias(FEATURES_COLUMN)
    )
    has_nan = F.array_contains(FEATURES_COLUMN, math.nan)
    validated = F.when(has_nan, F.raise_error("a feature is NaN")).otherwise(
        F.col(FEATURES_COLUMN)
    )
    attributes = [{"idx": index, "name": name} for index, name in enumerate(input_cols)]
    metadata = {
        "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(input_cols)}
    }
    return arrays_df.select(
        *keep_cols, validated.alias(FEATURES_COLUMN, metadata=metadata)
    )


def to_vectors(df: DataFrame) -> DataFrame:
    """Convert feature arrays to MLlib vectors. Learners that train within a task do not need this copy."""
    field = df.schema[FEATURES_COLUMN]
    if not isinstance(field.dataType, ArrayType):
        return df
    return df.withColumn(
        FEATURES_COLUMN, array_to_vector(FEATURES_COLUMN)
    ).withMetadata(FEATURES_COLUMN, field.metadata)


def with_feature_vector(
    df: DataFrame, input_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Like ``with_feature_array``, but return the features as MLlib vectors, which every learner accepts."""
    return to_vectors(with_feature_array(df, input_cols, keep_cols))


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.where(F.col(label_col).isNotNull())


def fit_concurrently(
    spark: SparkSession, fit_fn: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run distributed fits concurrently and yield their results in input order.

    A single fit leaves the cluster idle between tree levels, so running several improves utilization.
    """
    pool = ThreadPoolExecutor(
        min(FITS_PER_CORE * spark.sparkContext.defaultParallelism, MAX_CONCURRENT_FITS)
    )
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), item)
            for item in items
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def frequent_cleanup(
    spark: SparkSession, seconds: float = CLEANUP_SECONDS
) -> Iterator[None]:
    """Trigger JVM garbage collection periodically. With overlapping contexts, only one does so at a time.

    Every tree level leaves broadcast variables behind, which Spark frees only after a GC, by default every
    30 minutes. Freeing a block scans all other blocks, so a long fit would otherwise keep slowing down.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        with _cleanup_lock:
            while not stop_event.wait(seconds):
                spark._jvm.System.gc()

    threading.Thread(target=run_periodic_gc, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()


def truncate_ensemble(model: GBTRegressionModel, num_trees: int) -> GBTRegressionModel:
    """Return a model with only the first ``num_trees`` trees, without refitting.

    The constructor that takes trees and weights is public in Scala but has no Python wrapper.
    """
    jvm = SparkSession.active()._jvm
    java_model = model._java_obj

    def copy_prefix(array: JavaArray) -> JavaArray:
        prefix = jvm.java.lang.reflect.Array.newInstance(
            array.getClass().getComponentType(), num_trees
        )
        jvm.System.arraycopy(array, 0, prefix, 0, num_trees)
        return prefix

    truncated_model = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        java_model.uid(),
        copy_prefix(java_model.trees()),
        copy_prefix(java_model.treeWeights()),
        java_model.numFeatures(),
    )
    return GBTRegressionModel(truncated_model)
