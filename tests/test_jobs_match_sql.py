"""Verify that each job with a DuckDB reference query returns the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfcast.jobs import discover_jobs
from shelfcast.operators import joins
from tests.support import assert_same_rows, run_sql, session_options

JOBS = discover_jobs()
REFERENCE_QUERIES = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "empty_dir"])
def test_job_matches_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    result_df = JOBS[name](spark, data_dir)

    assert_same_rows(result_df, run_sql(data_dir, REFERENCE_QUERIES[name]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.mark.parametrize(
    "name",
    [
        *(
            "build_enriched_features",
            "category_target_encoding",
            "forecasts_with_actuals",
            "sale_gaps",
        ),
        *(
            "refresh_features_after_updates",
            "sales_with_store_traffic",
            "unit_activity_histograms",
        ),
    ],
)
def test_results_do_not_depend_on_session_config_or_join_strategy(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    config_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.ansi.enabled": "false",
    }
    with session_options(spark, config_overrides):
        assert_same_rows(
            JOBS[name](spark, awkward_dir),
            run_sql(awkward_dir, REFERENCE_QUERIES[name]),
        )
