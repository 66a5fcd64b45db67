"""SparkSession configuration for the shelfcast jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution to broadcast small tables and handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The jobs build hundreds of expressions and generated classes, so reduce the overhead of both.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tree training creates several small broadcasts per level, and each allocates a full block.
    "spark.broadcast.blockSize": "256k",
    # Concurrent model fits create hundreds of broadcasts per second, so clean them up asynchronously.
    "spark.cleaner.referenceTracking.blocking": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism come from ``spark-submit``."""
    config = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("shelfcast").config(map=config).getOrCreate()
