"""Test that the cleaning pipeline reuses statistics from earlier steps and matches fitting each step separately."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.operators.cleaning import Cleaner
from riskframe.operators.cleaning.chain import SECTIONS
from riskframe.operators.cleaning.known_values import KnownTable
from riskframe.operators.quantiles import OrderStatistics
from riskframe.plans.cleaning import ONE_HOT_CLEANING
from riskframe.sources.tables import read_table
from tests.builders import INF, NAN
from tests.plans import count_spark_jobs

ALL_QUANTILES_CONFIG = ONE_HOT_CLEANING | {
    "outliers": {"limits": (0.1, 0.7)},
    "normalization": {"method": "robust"},
}
CONFIGURATIONS = {
    "all quantiles": ALL_QUANTILES_CONFIG,
    "some gaps stay": ALL_QUANTILES_CONFIG
    | {"missing_values": {"columns": ["sparse"]}, "rare_categories": {"threshold": 0}},
    "trimmed": ALL_QUANTILES_CONFIG | {"outliers": {"method": "trim"}},
    "overflow": {
        "missing_values": {},
        "normalization": {"method": "robust"},
        "binary_features": {},
    },
}


def fit_steps_sequentially(df, config):
    steps = []
    for section in filter(config.__contains__, SECTIONS):
        steps.append(SECTIONS[section](df, **config[section]))
        df = steps[-1].transform(df)
    return steps


@given(
    st.lists(st.integers(0, 5), max_size=9),
    st.integers(1, 9),
    st.integers(-1, 6),
    st.integers(0, 20),
)
def test_derives_imputed_quantiles_from_existing_statistics(
    values, null_count, fill_value, quantile_index
):
    stats = OrderStatistics(
        len(values), len(values) + null_count, dict(enumerate(sorted(values)))
    )
    imputed = KnownTable(None, [quantile_index / 20], {"x": stats}).after_filling(
        None, {"x": fill_value}
    )
    expected = np.quantile(values + [fill_value] * null_count, quantile_index / 20)
    assert imputed.quantiles(["x"], [quantile_index / 20])["x"] == pytest.approx(
        [expected]
    )


@pytest.mark.parametrize("name", CONFIGURATIONS)
def test_pipeline_matches_sequential_fit_on_edge_case_columns(spark, name):
    rng = np.random.default_rng(3)
    columns = {
        "sparse": np.where(rng.random(301) < 0.8, NAN, rng.normal(size=301)),
        "tied": rng.choice([0, 1, 2.5, INF], 301),
        "spiked": np.where(rng.random(301) < 0.1, 1e308, rng.normal(size=301) / 1000),
        "constant": 0.1,
        "empty": NAN,
        "kind": rng.choice(
            ["a", "B", "Other", "rare", None], 301, p=[0.5, 0.3, 0.1, 0.005, 0.095]
        ),
        "side": rng.choice(["left", "right"], 301),
    }
    df = spark.createDataFrame(pd.DataFrame(columns))
    assert Cleaner(CONFIGURATIONS[name]).fit(df).steps == fit_steps_sequentially(
        df, CONFIGURATIONS[name]
    )


def test_default_pipeline_runs_at_most_half_the_spark_jobs_of_sequential_fit(
    spark, data_dir
):
    df = read_table(spark, data_dir, "application_train")
    fitted = []
    pipeline_jobs = count_spark_jobs(
        spark, lambda: fitted.append(Cleaner(ONE_HOT_CLEANING).fit(df).steps)
    )
    sequential_jobs = count_spark_jobs(
        spark, lambda: fitted.append(fit_steps_sequentially(df, ONE_HOT_CLEANING))
    )
    assert fitted[0] == fitted[1] and pipeline_jobs <= min(9, sequential_jobs / 2)
