"""Tests for file sources and sinks. All file contents, including malformed records, are synthetic."""

import csv
import io
from collections import Counter
from datetime import datetime

import pytest

from riskframe.__main__ import main
from riskframe.plans import loading
from riskframe.sources.csv_files import read_csv
from riskframe.sources.csv_records import parse_application_records
from riskframe.sources.sinks import load_saved_table, save_splits, save_table
from riskframe.sources.tables import read_table
from riskframe.sources.upserts import UpsertTable
from tests.builders import INF, NAN

FIELDS = {
    "sk_id_curr": "bigint",
    "target": "int",
    "app_date": "timestamp_ntz",
    "amount": "double",
    "name": "string",
}
REJECTED = None


def test_parses_valid_records_and_rejects_malformed_records(spark):
    app_date = datetime(2022, 3, 4)
    cases = {
        "1,0,2022-03-04,1.5,plain": (1, 0, app_date, 1.5, "plain"),
        '2,1,2022-03-04 05:06:07, -2e3 ,"a,""b""\nc\\"': (
            2,
            1,
            datetime(2022, 3, 4, 5, 6, 7),
            -2000.0,
            'a,"b"\nc\\',
        ),
        '3,NA,2022-02-30,"null", NA ': (3, None, None, None, " NA "),
        "4,1,04.03.2022": (4, 1, None, None, None),
        ",,,,": (None, None, None, None, None),
        "5,0,2022-03-04,1,a,b": REJECTED,
        '6,0,2022-03-04,1,"open': REJECTED,
        '7,0,2022-03-04,1,in"side': REJECTED,
        '8,0,2022-03-04,1,"closed"late': REJECTED,
        "9.0,0": REJECTED,
        "10,0,,inf": REJECTED,
        "11,0,,1e999": REJECTED,
        "12,0,,1d": REJECTED,
    }
    lines = [
        (index, "in/application_train.csv", line) for index, line in enumerate(cases)
    ]
    lines += [
        (100 + index, "in/application_train.csv", line)
        for index, line in enumerate([None, "", "SK_ID_CURR,X"])
    ]
    lines += [(200, "in/application_test.csv", "13,2022-03-04,2,new")]
    raw_df = spark.createDataFrame(
        lines, "line_id bigint, file_name string, raw_line string"
    )
    parsed = parse_application_records(raw_df, FIELDS)
    records = parsed.records.collect()
    actual = {
        row.line_id: tuple(row[name] for name in FIELDS) if row.ok else REJECTED
        for row in records
    }
    assert actual == dict(enumerate(cases.values())) | {
        200: (13, None, app_date, 2.0, "new")
    }
    assert parsed.test.collect() == [(13, app_date, 2.0, "new")]
    assert Counter(row.reason for row in parsed.rejected.collect()) == {
        "too many fields": 1,
        "unclosed or misplaced quote": 3,
        "unreadable number in sk_id_curr": 1,
        "unreadable number in amount": 3,
    }


def test_ingestion_job_matches_csv_reader_and_writes_all_records(
    spark, data_dir, tmp_path
):
    records = loading.load_application_csv(spark, data_dir, str(tmp_path)).collect()
    lines = {
        row.line_id: row.raw_line
        for row in read_table(spark, data_dir, "application_csv").collect()
    }
    assert len(records) == sum(
        bool(line) and not line.startswith("SK_ID_CURR") for line in lines.values()
    )
    for record in records:
        if record.employer_name is not None:
            fields = next(csv.reader(io.StringIO(lines[record.line_id], newline="")))
            assert (record.sk_id_curr, record.employer_name) == (
                int(fields[0]),
                fields[-1],
            )
    n_train, n_test, n_rejected = (
        read_table(spark, str(tmp_path), name).count()
        for name in ("application_train", "application_test", "rejected_lines")
    )
    assert (n_train + n_test, n_rejected) == (
        sum(row.ok for row in records),
        sum(not row.ok for row in records),
    )


def test_csv_round_trips_and_overwrites_existing_output(spark, tmp_path):
    timestamp = datetime(2021, 3, 28, 2, 30, 0, 123456)
    texts = [
        " padded ",
        'a,"b"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "\r",
        "NA",
        "null",
        "#x",
        "é😀",
        "x" * 50_000,
        '"',
    ]
    rows = [
        (2**62 + index, 0.1 + 0.2, timestamp, text) for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        [*rows, (1, NAN, None, ""), (None, INF, None, None)],
        "id bigint, x double, at timestamp_ntz, text string",
    )
    for _ in range(2):
        path = save_table(df, f"{tmp_path}/new/table")
    expected = [*rows, (1, None, None, None), (None, None, None, None)]
    assert Counter(load_saved_table(spark, path, df.schema).collect()) == Counter(
        expected
    )


def test_save_table_rejects_unknown_formats_and_directories_with_unrelated_files(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="file format"):
        save_table(spark.range(1), f"{tmp_path}/table", "pickle")
    (tmp_path / "table.csv").mkdir()
    (tmp_path / "table.csv" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        save_table(spark.range(1), f"{tmp_path}/table")
    assert (tmp_path / "table.csv" / "notes.txt").read_text() == "keep me"


def test_save_splits_names_outputs_by_position(spark, tmp_path):
    df = spark.range(1)
    paths = save_splits(
        [df, None, df, None, None, df, df], f"{tmp_path}/set", "parquet"
    )
    assert paths == [
        f"{tmp_path}/set{suffix}.parquet"
        for suffix in ("_train", "_test", "_test_target", "_part6")
    ]


def test_split_and_save_writes_split_features_without_target(
    spark, small_data_dir, tmp_path
):
    splits = loading.split_and_save(spark, small_data_dir, str(tmp_path)).collect()
    assert Counter(row.split for row in splits) == {"train": 90, "val": 30, "test": 30}
    val_df = read_csv(spark, f"{tmp_path}/applications_val.csv")
    assert "target" not in val_df.columns
    assert {row.sk_id_curr for row in val_df.collect()} == {
        row.sk_id_curr for row in splits if row.split == "val"
    }


def test_upsert_replaces_by_key_and_is_idempotent_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for version, keys in enumerate([[1, None], [1, 2], [None], [3, 1]]):
        batch_df = spark.createDataFrame(
            [(key, version) for key in keys], "key int, version int"
        )
        assert table.upsert(batch_df, f"delivery {version}/a.b")
        expected |= dict.fromkeys(keys, version)
    assert not table.upsert(
        batch_df.selectExpr("key", "99 AS version"), "delivery 0/a.b"
    )
    assert Counter(table.read().collect()) == Counter(expected.items())


def test_read_by_key_prunes_buckets(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], buckets=8)
    assert (
        table.upsert(spark.range(0), "nothing")
        and UpsertTable(spark, str(tmp_path), ["id"]).read().collect() == []
    )
    table.upsert(spark.range(100), "all")
    pruned_df = table.read(only=spark.range(42, 43))
    assert (
        pruned_df.collect(),
        len(pruned_df.inputFiles()),
        len(table.read().inputFiles()),
    ) == ([(42,)], 1, 8)
    assert table.read(only=spark.range(0)).collect() == []


def test_cli_runs_job(spark, small_data_dir, tmp_path):
    main(["confusion_matrix", small_data_dir, str(tmp_path)])
    assert read_table(spark, str(tmp_path), "confusion_matrix_result").count() % 4 == 0
