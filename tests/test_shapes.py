import numpy as np
import pytest
from shelfcast.plans.exploration import cluster_weekly_shapes
from tests.support import day, to_sorted_pandas, write_tables


@pytest.mark.parametrize("patterns", [0, 1, 3, 4])
def test_cluster_count_matches_distinct_pattern_count(spark, tmp_path, patterns):
    weekdays = [*range(patterns), *[0] * (50 if patterns else 0)]
    rows = [
        (item, day(weekday), 1, item, 1.0 + item, None)
        for item, weekday in enumerate(weekdays)
    ]
    result = to_sorted_pandas(
        cluster_weekly_shapes(spark, write_tables(tmp_path, daily_sales=rows)),
        "unit_id",
    )

    assert len(result) == len(rows) and (result["distance"] == 0).all()
    assert set(result["shape_group"]) == set(range(patterns))
