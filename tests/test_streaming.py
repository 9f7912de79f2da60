"""Tests that streaming output matches batch output regardless of micro-batch boundaries or restarts."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from riskframe.operators.models import score_table
from riskframe.plans import get_reference_queries, streams
from riskframe.sources import filesystem
from riskframe.sources.tables import read_table
from tests.comparison import assert_same_table, run_sql


def write_stream_file(table, input_dir, table_name, part_index):
    (input_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(table, input_dir / f"{table_name}.parquet" / f"{part_index}.parquet")


def inject_commit_failure(monkeypatch, path_fragment, after_commit):
    """Fail commits whose path contains ``path_fragment``, just before or just after they take effect."""
    original_write_json = filesystem.write_json

    def failing_write_json(spark, path, document):
        if after_commit or path_fragment not in path:
            original_write_json(spark, path, document)
        if path_fragment in path:
            raise OSError("stopped for the test")

    monkeypatch.setattr(filesystem, "write_json", failing_write_json)


@pytest.mark.parametrize(
    "after", [False, True], ids=["stopped before commit", "stopped after commit"]
)
def test_payment_feature_stream_recovers_from_commit_failure(
    spark, small_data_dir, tmp_path, after
):
    table_name = "installments_payments"
    output_dir = f"{tmp_path}/out"
    payments = pq.read_table(f"{small_data_dir}/{table_name}.parquet").sort_by(
        "amt_payment"
    )
    write_stream_file(payments[:1500], tmp_path, table_name, 0)
    streams.stream_loan_payment_features(spark, str(tmp_path), output_dir)
    write_stream_file(payments[1500:3000], tmp_path, table_name, 1)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        inject_commit_failure(monkeypatch, "loan_features", after)
        streams.stream_loan_payment_features(spark, str(tmp_path), output_dir)
    write_stream_file(payments[3000:], tmp_path, table_name, 2)
    stored_df = streams.stream_loan_payment_features(spark, str(tmp_path), output_dir)
    assert_same_table(
        stored_df.toArrow(),
        run_sql(
            get_reference_queries()["stream_loan_payment_features"], small_data_dir
        ),
    )


def test_stream_scores_each_application_once_and_matches_batch(
    spark, small_data_dir, tmp_path
):
    shutil.copy(f"{small_data_dir}/application_train.parquet", tmp_path)
    applications = pq.read_table(f"{small_data_dir}/application_test.parquet")
    output_dir = f"{tmp_path}/out"
    for part_index, rows in enumerate(
        [applications[:10], applications[10:], applications[:0]]
    ):
        write_stream_file(rows, tmp_path, "application_test", part_index)
        stored_df = streams.stream_score_applications(spark, str(tmp_path), output_dir)
    batch_df = score_table(
        f"{output_dir}/scorecard", read_table(spark, small_data_dir, "application_test")
    )
    assert_same_table(
        stored_df.toArrow(), batch_df.select(*stored_df.columns).toArrow()
    )


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, small_data_dir, tmp_path
):
    streams.stream_loan_payment_features(spark, small_data_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "loan_features.checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
