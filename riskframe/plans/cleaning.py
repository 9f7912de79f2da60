"""Profiling and cleaning jobs for the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import (
    BUREAU_ID,
    CLIENT_ID,
    LABEL,
    LOAN_ID,
    categorical_columns,
    feature_columns,
    floating_columns,
    melt,
    project,
    union_tables,
)
from riskframe.functions.expressions import array_of, quoted, text
from riskframe.operators.cleaning import (
    Cleaner,
    CleanerModel,
    column_profile,
    find_anomalies,
    fit_binarization,
    fit_encoding,
    fit_imputation,
    fit_outlier_treatment,
    fit_rare_grouping,
    fit_scaling,
    missing_value_summary,
)
from riskframe.operators.cleaning.scaling import flag_name
from riskframe.operators.quantiles import Quantiles, column_quantiles
from riskframe.runtime import (
    cached,
    create_local_dataframe,
    map_concurrently,
    generate_shared_path,
    generate_unique_name,
)
from riskframe.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES
from riskframe.sources.sinks import write_output, save_and_reload
from riskframe.sources.tables import read_table, read_tables

PERCENTILES = (5, 25, 50, 75, 95)
APPLICATION_AMOUNTS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
)

# Thresholds on days and amount overdue for treating a bureau credit as seriously delinquent.
OVERDUE_THRESHOLDS = {"credit_day_overdue": 30, "amt_credit_sum_overdue": 1000}

LABEL_ENCODED_CLEANING = {
    "missing_values": {"strategy": "median"},
    "outliers": {"method": "winsorize", "limits": (0.05, 0.95)},
    "rare_categories": {"threshold": 0.01},
    "categorical_encoding": {"method": "label"},
    "normalization": {"method": "standard"},
}
ONE_HOT_CLEANING = LABEL_ENCODED_CLEANING | {
    "categorical_encoding": {"method": "one-hot", "drop_first": True},
    "binary_features": {},
}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source column with its role and value count."""
    tables = read_tables(spark, data_dir, [*APPLICATION_TABLES, *HISTORY_TABLES])
    return union_tables(
        {name: column_profile(df) for name, df in tables.items()}, "table_name"
    )


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source table's columns by missing value count."""
    tables = read_tables(spark, data_dir, [*APPLICATION_TABLES, *HISTORY_TABLES])
    return union_tables(
        {name: missing_value_summary(df) for name, df in tables.items()}, "table_name"
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles needed to clean the largest history tables, with at most 0.1% rank error."""

    def estimate_quantiles(table_name: str) -> list[tuple]:
        df = read_table(spark, data_dir, table_name)
        columns = floating_columns(df)
        quantiles = column_quantiles(
            df, columns, [percent / 100 for percent in PERCENTILES], rank_error=0.001
        )
        empty_quantiles = Quantiles(0, [None] * len(PERCENTILES))
        return [
            (
                table_name,
                column,
                percent,
                quantiles.get(column, empty_quantiles).count,
                value,
            )
            for column in columns
            for percent, value in zip(
                PERCENTILES, quantiles.get(column, empty_quantiles).values, strict=True
            )
        ]

    estimates = map_concurrently(
        spark, estimate_quantiles, ["installments_payments", "credit_card_balance"]
    )
    schema = "table_name string, column_name string, percent int, value_count bigint, estimate double"
    return create_local_dataframe(spark, chain.from_iterable(estimates), schema)


def anomalies_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in previous applications that lie outside their column's IQR fences."""
    return find_anomalies(
        read_table(spark, data_dir, "previous_application"), [LOAN_ID], "iqr"
    )


def anomalies_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bureau values more than three standard deviations from their column's mean."""
    return find_anomalies(read_table(spark, data_dir, "bureau"), [BUREAU_ID], "zscore")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in bureau credits with the column mean."""
    bureau_df = read_table(spark, data_dir, "bureau")
    return fit_imputation(bureau_df, "mean").transform(bureau_df)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts and counts in credit card statements with the exact column median."""
    statements_df = read_table(spark, data_dir, "credit_card_balance")
    return fit_imputation(
        statements_df, "median", floating_columns(statements_df)
    ).transform(statements_df)


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing application categories with the column's most frequent value."""
    categorical_df = _read_application_categories(spark, data_dir)
    return fit_imputation(categorical_df, "most_frequent").transform(categorical_df)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in previous applications with 0 or "Unknown"."""
    previous_df = read_table(spark, data_dir, "previous_application")
    return fit_imputation(previous_df, "constant").transform(previous_df)


def winsorize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip numeric columns in the payment history to their 5th and 95th percentiles."""
    payments_df = read_table(spark, data_dir, "installments_payments")
    return fit_outlier_treatment(payments_df, "winsorize").transform(payments_df)


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop applications with any amount outside its column's 5th to 95th percentile range."""
    amounts_df = read_table(spark, data_dir, "application_train").select(
        CLIENT_ID, LABEL, *APPLICATION_AMOUNTS
    )
    return fit_outlier_treatment(amounts_df, "trim").transform(amounts_df)


def blank_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set application values more than three standard deviations from the mean to null for later imputation."""
    numeric_df = _numbers(spark, data_dir, "application_train", CLIENT_ID)
    return fit_outlier_treatment(numeric_df, "zscore").transform(numeric_df)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric application columns to zero mean and unit variance."""
    numeric_df = _numbers(spark, data_dir, "application_train", CLIENT_ID)
    return fit_scaling(numeric_df, "standard").transform(numeric_df)


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale numeric columns in previous applications to [0, 1]."""
    numeric_df = _numbers(spark, data_dir, "previous_application", LOAN_ID)
    return fit_scaling(numeric_df, "minmax").transform(numeric_df)


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric bureau columns by median and interquartile range, which are robust to long tails."""
    numeric_df = _numbers(spark, data_dir, "bureau", BUREAU_ID)
    return fit_scaling(numeric_df, "robust").transform(numeric_df)


def binarize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bureau values above their overdue threshold or column median; empty columns get null flags."""
    bureau_df = read_table(spark, data_dir, "bureau")
    binarized_df = fit_binarization(bureau_df, thresholds=OVERDUE_THRESHOLDS).transform(
        bureau_df
    )
    flag_columns = list(map(flag_name, floating_columns(bureau_df)))
    missing_flags = {
        flag: "INT(NULL)" for flag in flag_columns if flag not in binarized_df.columns
    }
    return project(binarized_df, missing_flags).select(BUREAU_ID, *flag_columns)


def group_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace categories that occur in fewer than 1% of applications with "Other"."""
    categorical_df = _read_application_categories(spark, data_dir)
    return fit_rare_grouping(categorical_df).transform(categorical_df)


def encode_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categories in previous applications and list each application's true flags."""
    previous_df = read_table(spark, data_dir, "previous_application")
    encoder = fit_encoding(previous_df, "one-hot")
    wide_df = write_output(
        encoder.transform(previous_df), output_dir, "previous_application_flags"
    )
    sorted_flags = sorted((title, flag) for flag, title in encoder.titles.items())
    true_flags_expr = array_of(
        f"IF({quoted(flag)}, {text(title)}, NULL)" for title, flag in sorted_flags
    )
    return wide_df.selectExpr(
        LOAN_ID,
        f"array_compact(CAST({true_flags_expr} AS array<string>)) AS true_flags",
        f"{len(sorted_flags)} AS flag_count",
    )


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode application categories as consecutive integers, regardless of cardinality."""
    categorical_df = _read_application_categories(spark, data_dir)
    return fit_encoding(categorical_df, "label").transform(categorical_df)


def encode_binary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Binary-encode application categories and return one row per application and bit."""
    categorical_df = _read_application_categories(spark, data_dir)
    wide_df = write_output(
        fit_encoding(categorical_df, "binary").transform(categorical_df),
        output_dir,
        "application_bits",
    )
    return melt(wide_df, [CLIENT_ID]).selectExpr(
        CLIENT_ID, "feature", "INT(feature_value) AS bit_value"
    )


def preprocess_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Mapping[str, Mapping[str, Any]] = ONE_HOT_CLEANING,
) -> DataFrame:
    """Run the full cleaning pipeline on the labelled applications and write the preprocessed table.

    Returns one row per application and feature.
    """
    applications_df = read_table(spark, data_dir, "application_train")
    cleaner = Cleaner(config).fit(applications_df)
    wide_df = write_output(
        cleaner.transform(applications_df), output_dir, "prepared_applications"
    )
    return melt(wide_df, [CLIENT_ID], cleaner.titles(feature_columns(wide_df)))


def preprocess_fit_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Mapping[str, Mapping[str, Any]] = LABEL_ENCODED_CLEANING,
) -> DataFrame:
    """Fit the cleaning pipeline on labelled applications, save it, and apply it to new applications."""
    folder = output_dir or generate_shared_path(spark, "prepared")
    labelled_df, new_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    cleaner_path = generate_unique_name(f"{folder}/cleaner")
    with cached(labelled_df):
        Cleaner(config).fit(labelled_df).save(cleaner_path)
    cleaned_df = CleanerModel.load(cleaner_path).transform(new_df.drop("app_date"))
    return save_and_reload(cleaned_df, f"{folder}/prepared_new_applications")


def _numbers(
    spark: SparkSession, data_dir: str, table_name: str, row_id: str
) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    return df.select(row_id, *floating_columns(df))


def _read_application_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    applications_df = read_table(spark, data_dir, "application_train")
    return applications_df.select(CLIENT_ID, *categorical_columns(applications_df))
