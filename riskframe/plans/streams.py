"""Streaming jobs that incrementally update an output table.

Each call processes the files that have arrived since the last call with the same ``output_dir``, and
returns the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import CLIENT_ID, LOAN_ID, project
from riskframe.operators.models import RiskModel, score_table
from riskframe.plans.evaluation import MONITORING_START, SCORING_MONTH
from riskframe.plans.models import save_scorecard
from riskframe.runtime import generate_shared_path
from riskframe.sources.schemas import (
    NEW_APPLICATION_SCHEMA,
    PAYMENT_SCHEMA,
    SCORE_LOG_SCHEMA,
)
from riskframe.sources.tables import read_table, stream_table
from riskframe.sources.upserts import UpsertTable
from riskframe.streaming import (
    append_stream,
    frozen_baseline,
    stream_drift,
    stream_payment_features,
    upsert_stream,
)


def stream_score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each new application exactly once, using the scorecard saved on the first call."""
    base_dir = output_dir or generate_shared_path(spark, "scoring")
    if not RiskModel.is_saved(spark, f"{base_dir}/scorecard"):
        save_scorecard(
            read_table(spark, data_dir, "application_train"), f"{base_dir}/scorecard"
        )
    applications = stream_table(
        spark, data_dir, "application_test", NEW_APPLICATION_SCHEMA
    )
    scored_df = score_table(f"{base_dir}/scorecard", applications).select(
        CLIENT_ID, "app_date", "score", "predicted"
    )
    append_stream(scored_df, f"{base_dir}/streamed_scores").awaitTermination()
    return spark.read.schema(scored_df.schema).parquet(f"{base_dir}/streamed_scores")


def stream_loan_payment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each loan's payment and delinquency features as new payments arrive."""
    table = UpsertTable(
        spark,
        f"{output_dir or generate_shared_path(spark, 'payments')}/loan_features",
        [LOAN_ID],
    )
    payments = stream_table(spark, data_dir, "installments_payments", PAYMENT_SCHEMA)
    upsert_stream(stream_payment_features(payments), table).awaitTermination()
    return table.read()


def stream_score_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's monthly score drift against the baseline frozen on the first call."""
    base_dir = output_dir or generate_shared_path(spark, "drift")
    historical_scores = read_table(spark, data_dir, "score_log").where(
        f"scored_at < {MONITORING_START}"
    )
    baseline = frozen_baseline(
        f"{base_dir}/baseline", historical_scores, "y_score", ["model_name"]
    )
    score_log = stream_table(spark, data_dir, "score_log", SCORE_LOG_SCHEMA)
    recent_scores = project(
        score_log.where(f"scored_at >= {MONITORING_START}"),
        {"month_start": SCORING_MONTH},
    )
    table = UpsertTable(
        spark, f"{base_dir}/monthly_drift", ["model_name", "month_start"]
    )
    upsert_stream(
        stream_drift(recent_scores, baseline, "y_score", "month_start"), table
    ).awaitTermination()
    return table.read().select(
        "model_name", "month_start", "actual_rows", "out_of_range", "psi", "alert"
    )
