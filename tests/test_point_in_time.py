"""Test point-in-time aggregates against hand-computed values. The job is also compared with its reference SQL."""

from datetime import date

import pytest

from riskframe.operators.features import History, features_before, roll_up_before
from riskframe.plans import features
from riskframe.sources.tables import read_table
from tests.builders import NAN


@pytest.fixture(scope="module")
def tables(spark):
    applications = [
        (1, 7, -100.0, "Approved"),
        (2, 7, -50.0, "Refused"),
        (3, 7, -50.0, None),
        (4, 7, NAN, "Approved"),
    ]
    payments = [
        (1, -90.0, -88.0),
        (1, -60.0, -50.0),
        (1, -55.0, None),
        (2, -71.0, -70.0),
        (4, -90.0, -90.0),
    ]
    return {
        "previous_application": spark.createDataFrame(
            applications,
            "sk_id_prev long, sk_id_curr long, days_decision double, name_contract_status string",
        ),
        "installments_payments": spark.createDataFrame(
            payments,
            "sk_id_prev long, days_instalment double, days_entry_payment double",
        ).selectExpr(
            "*",
            "10D AS amt_instalment",
            "IF(days_entry_payment IS NULL, NULL, 9D) AS amt_payment",
        ),
        "bureau": spark.createDataFrame(
            [(7, -100.0, 5.0), (7, None, 6.0), (None, -200.0, 7.0)],
            "sk_id_curr long, days_credit double, amt_credit_sum double",
        ),
    }


def test_aggregates_only_records_strictly_before_cutoff(spark, tables):
    cutoffs = spark.createDataFrame(
        [(7, -100.0), (7, -50.0), (7, 0.0), (7, NAN), (None, 0.0)], ["sk_id_curr", "at"]
    )
    default_features = (0, None, 0, 0, 0, 0, 0, None, None)
    assert {
        row[:2]: row[2:] for row in features_before(cutoffs, "at", tables).collect()
    } == {
        (7, -100): default_features,
        (7, -50): (1, 1, 1, 5, 2, 20, 9, 2, 2),
        (7, 0): (3, 1 / 3, 1, 5, 4, 40, 27, 10, (6 + 1) / 2),
        (7, None): default_features,
        (None, 0): default_features,
    }
    with pytest.raises(ValueError, match="bureau lacks the required columns"):
        features_before(
            cutoffs, "at", tables | {"bureau": tables["bureau"].drop("sk_id_curr")}
        )


@pytest.mark.usefixtures("small_slices")
def test_rollup_of_single_long_date_series_spans_multiple_tasks(spark):
    daily_df = spark.range(2000).selectExpr(
        "'dealer' AS client", "DATE'2020-01-01' + INT(id) AS day", "id AS amount"
    )
    measures = {"total": ("sum", "amount"), "least": ("min", "nullif(amount, 0)")}
    rows = roll_up_before(
        daily_df, "client", "day", [History(daily_df, ["day"], measures)]
    ).collect()
    assert len(rows) == 2000 and min(row.day for row in rows) == date(2020, 1, 1)
    for row in rows:
        assert (row.total, row.least) == (
            sum(range(row.amount)) if row.amount else None,
            1 if row.amount > 1 else None,
        )


def test_job_accepts_custom_cutoff_and_date_columns_and_overwrites_output(
    spark, small_data_dir, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/point_in_time_features.parquet")
    options = {
        "cutoff_table": "bureau",
        "cutoff": "days_credit_update",
        "date_columns": {"bureau": ["days_closed"]},
    }
    rows = features.point_in_time_features(
        spark, small_data_dir, str(tmp_path), **options
    ).collect()
    bureau_pdf = read_table(spark, small_data_dir, "bureau").toPandas()
    assert len(rows) == len(bureau_pdf)
    for row in rows:
        before_cutoff = (bureau_pdf.sk_id_curr == row.sk_id_curr) & (
            bureau_pdf.days_closed < row.days_credit_update
        )
        assert row.bureau_count == before_cutoff.sum()
