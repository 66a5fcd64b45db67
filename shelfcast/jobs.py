"""Job discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    baselines,
    evaluation,
    experiment,
    exploration,
    features,
    forecasting,
    ingest,
    maintenance,
    panels,
    profiling,
    selection,
    studies,
    tuning,
)
from shelfcast.streaming import history, sales

MODULES = (
    *(ingest, profiling, selection, exploration, panels, features, baselines),
    *(
        forecasting,
        tuning,
        experiment,
        studies,
        evaluation,
        maintenance,
        sales,
        history,
    ),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``MODULES`` that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: job
        for module in MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
