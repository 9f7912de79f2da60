from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators.features import (
    add_lag_features,
    add_pairwise_products,
    add_polynomial_terms,
    aggregate_groups,
)
from tests.builders import NAN, numbers, collect_column, words

AS_OF = datetime(2024, 7, 1)


def test_products_propagate_missing_values_and_polynomials_fill_with_zero(spark):
    df = spark.createDataFrame(
        [(1, 2.0, NAN, 3.0)], "target int, a double, b double, c double"
    )
    products_df = add_pairwise_products(df).drop(*df.columns)
    assert products_df.first().asDict() == {"a_x_b": None, "a_x_c": 6, "b_x_c": None}
    terms_df = add_polynomial_terms(df, degree=3, interaction_only=True).drop(
        *df.columns
    )
    assert terms_df.first().asDict() == {"a b": 0, "a c": 6, "b c": 0, "a b c": 0}
    assert add_pairwise_products(df, ["a", "absent"]).columns == df.columns


def test_all_null_groups_sum_to_zero_and_null_keys_are_dropped(spark):
    df = spark.createDataFrame([(1, None), (None, 5.0)], "key int, x double")
    assert aggregate_groups(df, "key", ["x", "absent"]).collect() == [
        (1, None, None, None, 0, 0)
    ]
    with pytest.raises(ValueError, match="lacks"):
        aggregate_groups(df, "absent", ["x"])


def test_ordered_and_custom_aggregates(spark):
    def spread(values):
        return F.max(values) - F.min(values)

    df = spark.createDataFrame(
        [(1, 3, 7.0), (1, 1, None), (1, 2, 9.0), (1, 4, NAN)],
        "key int, at int, x double",
    )
    actual_df = aggregate_groups(
        df,
        "key",
        {"x": ["first", "last", "median", spread], "at": "max"},
        order_by=["at"],
    )
    assert actual_df.first().asDict() == {
        "key": 1,
        "x_first": 9,
        "x_last": 7,
        "x_median": 8,
        "x_spread": 2,
        "at": 4,
    }
    with pytest.raises(ValueError, match="order_by"):
        aggregate_groups(df, "key", ["x"], ["first"])


def test_pct_change_forward_fills_nulls(spark):
    lagged_df = add_lag_features(
        numbers(spark, 10, None, 20, 0, 5), ["x"], [1], ["sk_id_curr"]
    )
    assert collect_column(lagged_df, "x_lag_1") == [None, 10, None, 20, 0]
    assert collect_column(lagged_df, "x_diff_1") == [None, None, None, -20, 5]
    assert collect_column(lagged_df, "x_pct_change_1") == [None, 0, 1, -1, None]


@pytest.mark.usefixtures("small_slices")
def test_lags_match_pandas_across_slices_null_runs_and_duplicates(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"loan": np.where(rng.random(900) < 0.7, 0, rng.integers(1, 30, 900))}
    )
    pdf = pdf.assign(day=np.arange(900), x=rng.integers(1, 9, 900).astype(float))
    pdf.loc[100:400, "x"] = np.nan
    pdf = pd.concat([pdf, *[pdf.iloc[[500]]] * 450]).sort_values(
        "day", ignore_index=True
    )
    actual = add_lag_features(
        spark.createDataFrame(pdf), ["x"], [2, 60, -45], ["day"], "loan"
    ).toPandas()
    filled = pdf.groupby("loan")["x"].ffill()
    for period, suffix in ((2, "2"), (60, "60"), (-45, "m45")):
        pdf[f"x_lag_{suffix}"] = pdf.groupby("loan")["x"].shift(period)
        pdf[f"x_pct_change_{suffix}"] = (
            filled / filled.groupby(pdf["loan"]).shift(period) - 1
        )
    row_counts = [
        Counter(map(tuple, frame[pdf.columns].fillna(-99).to_numpy()))
        for frame in (actual, pdf)
    ]
    assert row_counts[0] == row_counts[1]
