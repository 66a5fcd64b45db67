from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from shelfcast.models.learners import (
    FEATURES_COLUMN,
    FitPartitioning,
    Forest,
    with_feature_vector,
)
from tests.support import to_sorted_pandas, to_sorted_tuples

SIZE, WIDTH, INPUTS = 3000, 6, ["a", "b", "c"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.integers(WIDTH, size=(SIZE, 3)), columns=INPUTS)
    label = pdf["a"] * pdf["b"] + pdf["c"] + rng.normal(size=SIZE)
    return pdf.assign(id=range(SIZE), label=label)


def make_vector_df(spark, pdf):
    return with_feature_vector(spark.createDataFrame(pdf), INPUTS, ["id", "label"])


def get_predictions(model, df):
    return to_sorted_pandas(model.transform(df).drop(FEATURES_COLUMN), "id")[
        "prediction"
    ]


def test_forest_depends_on_seed_not_partitioning_and_matches_mllib_error(spark, table):
    df = make_vector_df(spark, table)
    forest = Forest(slice_rows=SIZE)
    single_partition, repartitioned, reseeded, mllib = (
        get_predictions(learner.fit(train_df, "label"), df)
        for learner, train_df in (
            (forest, df.coalesce(1)),
            (replace(forest, layout=FitPartitioning(1, 1000)), df.repartition(5, "id")),
            (replace(forest, seed=-1), df),
            (Forest(), df),
        )
    )
    np.testing.assert_allclose(single_partition, repartitioned)
    assert not np.allclose(single_partition, reseeded)
    assert (single_partition - table["label"]).std() == pytest.approx(
        (mllib - table["label"]).std(), rel=0.03
    )
