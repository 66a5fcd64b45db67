from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from shelfcast.models.learners import FEATURES_COLUMN, Boosting, with_feature_vector
from tests.support import assert_same_rows, day

FEATURE_COLUMNS = ["smooth", "few_values", "mostly_zero", "with_gaps", "constant"]


@pytest.fixture(scope="module")
def splits(spark):
    rng, num_rows = np.random.default_rng(1), 2400
    pdf = pd.DataFrame(
        {
            "unit_id": np.arange(num_rows) % 40,
            "date": [day(n // 40) for n in range(num_rows)],
            "smooth": rng.normal(size=num_rows),
            "few_values": rng.integers(5, size=num_rows),
            "mostly_zero": rng.exponential(size=num_rows)
            * (rng.random(num_rows) < 0.3),
            "with_gaps": rng.random(num_rows),
            "constant": 1.0,
        }
    )
    pdf["target_07"] = (
        pdf["smooth"] * pdf["few_values"]
        + pdf["mostly_zero"]
        + rng.normal(size=num_rows)
    )
    df = spark.createDataFrame(pdf).withColumns(
        {
            "with_gaps": F.expr("if(with_gaps < 0.8, with_gaps, NULL)"),
            "cluster": F.expr("nullif(unit_id % 2, 0)"),
            "fold": F.lit(0),
            "role": F.when(F.col("date") < day(45), "train").otherwise("test"),
        }
    )
    return with_feature_vector(
        df, FEATURE_COLUMNS, ["unit_id", "date", "cluster", "fold", "role", "target_07"]
    )


@pytest.mark.parametrize(
    "settings", [{}, {"max_bins": 300, "max_depth": 3}, {"min_leaf_rows": 1300}]
)
def test_slice_boosting_matches_mllib_with_same_hyperparameters(splits, settings):
    boosting = Boosting(rounds=4, **settings)
    learners = boosting, replace(boosting, slice_rows=splits.count())
    assert_same_rows(
        *(
            learner.fit(splits, "target_07").transform(splits).drop(FEATURES_COLUMN)
            for learner in learners
        )
    )


def test_feature_vector_is_not_computed_for_filtered_out_rows(spark):
    df = spark.range(4).withColumn(
        "x", F.expr("if(id = 2, id, raise_error('computed'))")
    )
    assert list(
        with_feature_vector(df, ["x"], ["id"]).where("id = 2").first()[FEATURES_COLUMN]
    ) == [2]


def test_rejects_nan_features(spark):
    with pytest.raises(Exception, match="NaN"):
        with_feature_vector(
            spark.range(1).withColumn("x", F.lit(np.nan)), ["x"], ["id"]
        ).collect()
