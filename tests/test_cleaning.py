import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskframe.operators.cleaning import (
    Cleaner,
    CleanerModel,
    find_anomalies,
    fit_binarization,
    fit_encoding,
    fit_imputation,
    fit_outlier_treatment,
    fit_rare_grouping,
    fit_scaling,
    missing_value_summary,
)
from riskframe.plans.cleaning import approx_column_quantiles
from riskframe.runtime import materialize
from riskframe.sources.tables import read_table
from tests.builders import INF, NAN, numbers, collect_column, words


@pytest.mark.parametrize(
    ("fit", "method", "given", "expected"),
    [
        (fit_imputation, "mean", [1, 2, 4, 10, None], [1, 2, 4, 10, 4.25]),
        (fit_imputation, "median", [1, 2, 4, 10, NAN], [1, 2, 4, 10, 3]),
        (fit_imputation, "median", [NAN, None], [None, None]),
        (fit_imputation, "constant", [1, -INF], [1, 0]),
        (fit_imputation, "most_frequent", [1, 1, None], [1, 1, None]),
        (
            fit_outlier_treatment,
            "winsorize",
            [1, 2, 4, 10, None],
            [1.15, 2, 4, 9.1, None],
        ),
        (fit_outlier_treatment, "trim", [1, 2, 4, 10, None], [2, 4, None]),
        (fit_outlier_treatment, "zscore", [0] * 11 + [5], [0] * 11 + [None]),
        (fit_outlier_treatment, "zscore", [0.1] * 7, [0.1] * 7),
        (fit_scaling, "standard", [0, 2], [-1, 1]),
        (fit_scaling, "standard", [0.1] * 7, [0] * 7),
        (fit_scaling, "minmax", [0, 2, None], [0, 1, None]),
        (fit_scaling, "minmax", [5, 5], [0, 0]),
        (fit_scaling, "robust", [0, 0, 0, 0, 9], [0, 0, 0, 0, 9]),
    ],
)
def test_numeric_steps(spark, fit, method, given, expected):
    df = numbers(spark, *given)
    assert collect_column(fit(df, method).transform(df)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("thresholds", "expected"), [(None, [0, 0, 1, 1, 0]), ({"X": 4}, [0, 0, 0, 1, 0])]
)
def test_binarization(spark, thresholds, expected):
    df = numbers(spark, 1, 2, 4, 10, NAN)
    assert (
        collect_column(
            fit_binarization(df, thresholds=thresholds).transform(df), "x_binary"
        )
        == expected
    )


def test_mode_imputation_breaks_ties_alphabetically(spark):
    df = words(spark, "b", "a", "b", "a", None, None, None)
    assert (
        collect_column(fit_imputation(df, "most_frequent").transform(df))[4:]
        == ["a"] * 3
    )


def test_groups_rare_and_unseen_categories_unless_all_are_rare(spark):
    grouping = fit_rare_grouping(words(spark, "a", "a", None, None, "b"), threshold=0.4)
    assert collect_column(grouping.transform(words(spark, "a", "b", None, "new"))) == [
        "a",
        "Other",
        None,
        "Other",
    ]
    df = words(spark, "a", "b", "c")
    assert collect_column(fit_rare_grouping(df, threshold=0.5).transform(df)) == [
        "a",
        "b",
        "c",
    ]


def test_one_hot_encoding_disambiguates_column_names_differing_by_case(spark):
    encoder = fit_encoding(words(spark, "b", "A", None, "B", "c.d"))
    encoded_df = encoder.transform(words(spark, "b", "A", None, "new"))
    assert encoded_df.columns == ["sk_id_curr", "x_B", "x_b__2", "x_c.d"]
    assert [tuple(row[1:]) for row in sorted(encoded_df.collect())] == [
        (False, True, False),
        *[(False,) * 3] * 3,
    ]
    assert len(fit_encoding(words(spark, "a", "b"), drop_first=False).titles) == 2


def test_label_and_binary_encoding(spark):
    df = words(spark, "b", "a", None, "c")
    assert collect_column(
        fit_encoding(df, "label").transform(words(spark, "b", None, "new"))
    ) == [2, 0, None]
    encoded_df = fit_encoding(df, "binary").transform(df)
    assert (
        collect_column(encoded_df, "x_bit0"),
        collect_column(encoded_df, "x_bit1"),
    ) == ([0, 1, 0, 1], [1, 0, 0, 1])


def test_saves_and_loads_cleaner_with_large_vocabulary(spark, tmp_path):
    train_df = spark.range(500).selectExpr(
        "id AS sk_id_curr", "format_string('v%03d', id % 300) AS x", "DOUBLE(id) y"
    )
    cleaner = Cleaner(
        {"categorical_encoding": {"method": "label"}, "missing_values": {}}
    ).fit(train_df)
    cleaner.save(f"{tmp_path}/cleaner")
    test_df = spark.createDataFrame(
        [(0, "v299", None), (1, "other", 1.0)], train_df.schema.toNullable()
    )
    assert sorted(
        CleanerModel.load(f"{tmp_path}/cleaner").transform(test_df).collect()
    ) == [(0, 299, 249.5), (1, None, 1)]


def test_cleaner_works_as_pipeline_stage(spark, tmp_path):
    df = numbers(spark, 0, 2, None)
    Pipeline(
        stages=[Cleaner({"normalization": {"method": "minmax"}, "missing_values": {}})]
    ).fit(df).save(f"{tmp_path}/model")
    assert collect_column(PipelineModel.load(f"{tmp_path}/model").transform(df)) == [
        0,
        1,
        0.5,
    ]


def test_cleaner_without_trimming_preserves_all_rows(spark):
    df = numbers(spark, 1, 2, 4, 10)
    cleaner = Cleaner({"outliers": {"method": "trim"}}).fit(df)
    assert (
        cleaner.transform(df).count(),
        cleaner.without_trimming().transform(df).count(),
    ) == (2, 4)


@pytest.mark.parametrize(
    "config",
    [{"polish": {}}, {"outliers": {"method": "ignore"}}, {"outliers": {"limit": 1}}],
)
def test_rejects_unknown_steps_methods_and_options(spark, config):
    with pytest.raises(ValueError, match="Unknown"):
        Cleaner(config).fit(numbers(spark, 1))


def test_all_steps_handle_empty_input(spark):
    empty_df = spark.createDataFrame([], "sk_id_curr bigint, x double, kind string")
    sections = (
        "missing_values",
        "outliers",
        "rare_categories",
        "normalization",
        "binary_features",
    )
    config = dict.fromkeys(sections, {}) | {
        "categorical_encoding": {"method": "binary"}
    }
    assert Cleaner(config).fit(empty_df).transform(empty_df).isEmpty()
    assert missing_value_summary(empty_df).isEmpty()
    assert all(
        find_anomalies(empty_df, ["sk_id_curr"], method).isEmpty()
        for method in ("iqr", "zscore")
    )


def test_cleaner_query_planning_scales_to_wide_tables(spark):
    wide_df = materialize(
        spark.range(100).selectExpr(
            *(f"DOUBLE(id + {index}) AS x{index}" for index in range(120))
        )
    )
    cleaner = Cleaner(
        {
            "missing_values": {},
            "outliers": {"method": "trim"},
            "normalization": {"method": "robust"},
        }
    )
    assert (
        len(cleaner.fit(wide_df).transform(wide_df).where("x0 IS NOT NULL").collect())
        == 90
    )


def test_approximate_quantiles_of_history_tables_are_within_rank_error(spark, data_dir):
    estimates = approx_column_quantiles(spark, data_dir).toPandas()
    for table_name, rows in estimates.groupby("table_name"):
        pdf = read_table(spark, data_dir, table_name).toPandas()
        for row in rows.itertuples():
            values = pdf[row.column_name].dropna()
            probability = row.percent / 100
            assert row.value_count == len(values)
            assert (values < row.estimate).sum() <= (probability + 0.001) * len(
                values
            ) + 1
            assert (values <= row.estimate).sum() >= (probability - 0.001) * len(
                values
            ) - 1
