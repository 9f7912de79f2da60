"""Jobs that derive features from applications and account histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import (
    CLIENT_ID,
    LABEL,
    LOAN_ID,
    has_columns,
    keep,
    melt,
    numeric_columns,
    existing_columns,
    role,
    union_tables,
)
from riskframe.operators.features import (
    HeldCategories,
    add_financial_ratios,
    add_lag_features,
    add_pairwise_products,
    add_polynomial_terms,
    add_time_features,
    aggregate_groups,
    build_client_table,
    bureau_features,
    card_features,
    features_before,
    pos_features,
    previous_features,
)
from riskframe.operators.features.aggregates import drop_null_keys
from riskframe.operators.features.as_of import DATE_COLUMNS
from riskframe.operators.features.category_counts import BLOCK_COLUMNS
from riskframe.operators.features.client_table import SOURCE_TABLE
from riskframe.operators.features.interactions import pairwise_terms, polynomial_terms
from riskframe.operators.vocabulary import MAX_GENERATED_COLUMNS
from riskframe.runtime import (
    compilable_code,
    map_concurrently_to_dict,
    generate_shared_path,
)
from riskframe.sources.catalog import land_delivery
from riskframe.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES
from riskframe.sources.sinks import write_output
from riskframe.sources.tables import read_table, read_tables

# Default reference timestamp for recency features.
AS_OF = datetime(2024, 7, 1)

# A few features from each source, used to summarize a client table of over 500 columns.
SUMMARY_FEATURES = (
    "ratio_debt_income",
    "bureau_count",
    "bureau_amt_credit_sum_debt_sum",
    "bb_closed_count_sum",
    "prev_app_count",
    "prev_approval_rate",
    "inst_days_late_mean_mean",
    "pos_sk_dpd_mean_mean",
    "cc_credit_utilization_mean_mean",
)

# Columns used to verify that CSV ingestion preserved dates, free text and the rows of every history table.
CONTROL_COLUMN_TYPES = {
    LABEL: "int",
    "app_date": "timestamp_ntz",
    "employer_name": "string",
    "bureau_count": "bigint",
    "bb_months_balance_size_sum": "double",
    "prev_app_count": "bigint",
    "inst_amt_payment_sum_sum": "double",
    "pos_sk_dpd_sum_sum": "double",
    "cc_amt_balance_sum_sum": "double",
}


def client_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    max_columns: int = MAX_GENERATED_COLUMNS,
) -> DataFrame:
    """Build and save the full client feature table, and return each applicant's summary features."""
    tables = read_tables(spark, data_dir, [*APPLICATION_TABLES, *HISTORY_TABLES])
    features_df = write_output(
        build_client_table(tables, as_of, max_columns=max_columns),
        output_dir,
        "client_features",
    )
    return features_df.select(SOURCE_TABLE, CLIENT_ID, LABEL, *SUMMARY_FEATURES)


def csv_folder_to_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build and save the client feature table from a directory of CSV files; return each applicant's control totals.

    Files without their key columns are rejected, and missing or unreadable files are skipped. Also writes the typed
    tables, ``skipped_files`` and the quarantined ``malformed_records`` to the output directory.
    """
    base_dir = output_dir or generate_shared_path(spark, "features")
    with compilable_code(spark):
        tables = land_delivery(
            spark, data_dir, base_dir, [*APPLICATION_TABLES, *HISTORY_TABLES]
        )
        features_df = write_output(
            build_client_table(tables, as_of), base_dir, "client_features"
        )
    control_exprs = (
        f"CAST({name if has_columns(features_df, name) else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in CONTROL_COLUMN_TYPES.items()
    )
    return features_df.selectExpr(SOURCE_TABLE, CLIENT_ID, *control_exprs)


def bureau_client_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate bureau credits and their monthly balances, returning one row per client and feature."""
    bureau, bureau_balances = read_tables(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    wide_df = bureau_features(bureau, bureau_balances, count_categories=False)
    return melt(write_output(wide_df, output_dir, "bureau_features"), [CLIENT_ID])


def previous_client_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate previous applications and their payments, returning one row per client and feature."""
    loans, payments = read_tables(
        spark, data_dir, ["previous_application", "installments_payments"]
    ).values()
    wide_df = previous_features(loans, payments, count_categories=False)
    return melt(write_output(wide_df, output_dir, "previous_features"), [CLIENT_ID])


def pos_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly point-of-sale (POS) and cash loan balances, returning one row per client."""
    return pos_features(read_table(spark, data_dir, "pos_cash_balance"))


def card_client_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly credit card statements, returning one row per client and feature."""
    wide_df = card_features(read_table(spark, data_dir, "credit_card_balance"))
    return melt(write_output(wide_df, output_dir, "card_features"), [CLIENT_ID])


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_table: str = "previous_application",
    cutoff: str = "days_decision",
    date_columns: Mapping[str, Sequence[str]] = DATE_COLUMNS,
) -> DataFrame:
    """Save each client's point-in-time history aggregates, using only records before each cutoff to avoid leakage.

    Cutoffs default to the decision dates of previous applications, but ``cutoff_table`` can be any table with client
    IDs and a ``cutoff`` column. ``date_columns`` maps each history table to its date columns.
    """
    decisions = read_table(spark, data_dir, cutoff_table)
    id_columns = [field.name for field in decisions.schema if role(field) == "id"]
    cutoffs_df = keep(decisions, existing_columns(decisions, [*id_columns, cutoff]))
    tables = read_tables(spark, data_dir, DATE_COLUMNS)
    return write_output(
        features_before(cutoffs_df, cutoff, tables, date_columns),
        output_dir,
        "point_in_time_features",
    )


def history_category_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_columns: int = BLOCK_COLUMNS,
) -> DataFrame:
    """Count each client's bureau credits and previous applications by category.

    Also saves the counts in wide format, with one column per category regardless of cardinality, as ``ColumnBlocks``
    of ``block_columns`` columns each.
    """
    prefixes = {"bureau": "bureau", "previous_application": "prev"}
    base_dir = output_dir or generate_shared_path(spark, "counts")

    def count_and_save_categories(table_name: str) -> DataFrame:
        counts = HeldCategories.count(
            drop_null_keys(
                read_table(spark, data_dir, table_name), [CLIENT_ID], table_name
            ),
            [CLIENT_ID],
        )
        counts.store_wide(
            f"{base_dir}/{table_name}_category_counts",
            prefixes[table_name],
            block_columns,
        )
        return counts.long()

    return union_tables(
        map_concurrently_to_dict(spark, count_and_save_categories, prefixes),
        SOURCE_TABLE,
    )


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the eight affordability ratios for each application."""
    applications = read_table(spark, data_dir, "application_train")
    return _select_added_columns(add_financial_ratios(applications), applications)


def time_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Derive calendar fields, cyclical encodings, recency, age and tenure for each application."""
    applications = read_table(spark, data_dir, "application_train")
    return _select_added_columns(
        add_time_features(applications, "app_date", as_of), applications
    )


def pairwise_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise products of the numeric columns, returning one row per application and pair."""
    applications = read_table(spark, data_dir, "application_train")
    wide_df = write_output(
        add_pairwise_products(applications), output_dir, "application_interactions"
    )
    return melt(
        wide_df, [CLIENT_ID], list(pairwise_terms(numeric_columns(applications)))
    )


def polynomial_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: Sequence[str] = (
        "days_birth",
        "ext_score_1",
        "ext_score_2",
        "ext_score_3",
    ),
    degree: int = 3,
) -> DataFrame:
    """Generate polynomial features up to ``degree``, returning one row per application and term.

    ``factors`` defaults to age and the external scores.
    """
    expanded_df = add_polynomial_terms(
        read_table(spark, data_dir, "application_train"), factors, degree
    )
    wide_df = write_output(expanded_df, output_dir, "application_polynomials")
    terms = list(polynomial_terms(factors, degree, interaction_only=False))
    long_df = melt(wide_df, [CLIENT_ID], terms, "term", "term_value")
    return long_df.selectExpr("*", "NOT contains(term, '^') AS interaction_only")


def group_aggregates(
    spark: SparkSession,
    data_dir: str,
    table: str = "installments_payments",
    by: str | Sequence[str] = CLIENT_ID,
    columns: Sequence[str] | Mapping[str, Sequence[str]] = (
        "amt_instalment",
        "amt_payment",
    ),
) -> DataFrame:
    """Aggregate columns per group, by default the instalment and payment amounts per client.

    Pass a mapping as ``columns`` to choose the aggregate functions for each column.
    """
    return aggregate_groups(read_table(spark, data_dir, table), by, columns)


def group_aggregates_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's exact median payment, payment dispersion, and distinct payment day and instalment counts."""
    aggregations = {
        "amt_payment": ["size", "median", "var", "std"],
        "days_entry_payment": ["nunique"],
        "amt_instalment": ["nunique"],
    }
    return aggregate_groups(
        read_table(spark, data_dir, "installments_payments"),
        [CLIENT_ID, LOAN_ID],
        aggregations,
    )


def card_balance_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balance lag features for each card at offsets of one, three and six statements."""
    statements = read_table(spark, data_dir, "credit_card_balance")
    balances = statements.select(LOAN_ID, "months_balance", "amt_balance")
    return add_lag_features(
        balances, ["amt_balance"], [1, 3, 6], ["months_balance"], LOAN_ID
    )


def payment_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and lead features from the previous and next payment on each loan."""
    order_columns = ["days_instalment", "days_entry_payment"]
    payments = read_table(spark, data_dir, "installments_payments").select(
        LOAN_ID, *order_columns, "amt_payment"
    )
    return add_lag_features(payments, ["amt_payment"], [1, -1], order_columns, LOAN_ID)


def single_series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annuity lag features at offsets of one and seven rows, treating all applications as one time series."""
    series_df = read_table(spark, data_dir, "application_train").select(
        CLIENT_ID, "app_date", "amt_annuity"
    )
    return add_lag_features(series_df, ["amt_annuity"], [1, 7], ["app_date", CLIENT_ID])


def _select_added_columns(features_df: DataFrame, applications: DataFrame) -> DataFrame:
    return features_df.select(
        CLIENT_ID, *features_df.columns[len(applications.columns) :]
    )
