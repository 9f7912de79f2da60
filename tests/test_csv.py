"""Tests for the CSV reader. All file contents, including malformed records, are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from riskframe.__main__ import main
from riskframe.plans import features
from riskframe.sources.csv_files import open_csv, read_csv
from riskframe.sources.tables import read_table, read_tables

SCHEMA = "sk_id_curr bigint, amt_credit double"


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(
    params=[(17, 1), (230, 3), (2**27, 10_000)],
    ids=["tiny splits", "small splits", "one split"],
)
def any_splits(spark, request):
    settings = {
        "spark.sql.files.maxPartitionBytes": request.param[0],
        "spark.sql.execution.arrow.maxRecordsPerBatch": request.param[1],
        "spark.sql.files.maxPartitionNum": 6,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def write(directory, content, name="bureau.csv", encoding="utf-8"):
    (directory / name).parent.mkdir(exist_ok=True)
    (directory / name).write_bytes(content.encode(encoding))
    return str(directory / name)


def test_resolves_columns_by_name_and_rejects_missing_columns(spark, tmp_path):
    path = write(tmp_path, "\ufeffAMT_CREDIT,other,sk_id_curr\r\n500,x,1\r\n")
    assert read_csv(spark, path, SCHEMA).collect() == [(1, 500.0)]
    with pytest.raises(ValueError, match="lacks the columns .'target'."):
        read_csv(spark, path, f"{SCHEMA}, target int")


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write(tmp_path, "a,b\n1,2\n", "parts.csv/first")
    write(tmp_path, "b,a\n2,1\n", "parts.csv/second")
    with pytest.raises(ValueError, match="different"):
        read_csv(spark, f"{tmp_path}/parts.csv")


def test_malformed_records_are_reported_or_fail_the_read(spark, tmp_path):
    path = write(
        tmp_path,
        'sk_id_curr,amt_credit\n1,2.5\n2,3,\n3\n4,abc\n5,"6\n6,"7"x\n\n7,NA\n8,"9\n',
    )
    table = open_csv(spark, path, SCHEMA)
    assert sorted(table.rows.collect()) == [(1, 2.5), (7, None)] and table.count() == (
        2,
        6,
    )
    assert {
        row.record: row.reason
        for row in table.malformed.where("endswith(file, 'bureau.csv')").collect()
    } == {
        "2,3,": "more or fewer fields than the header",
        "3": "more or fewer fields than the header",
        "4,abc": "unreadable number in amt_credit",
        **dict.fromkeys(['5,"6', '6,"7"x', '8,"9'], "unclosed or misplaced quote"),
    }
    with pytest.raises(PySparkException, match="Malformed record in .*bureau.csv"):
        read_csv(spark, path, SCHEMA).select("sk_id_curr").count()


def test_supports_custom_separator_quote_and_encoding(spark, tmp_path):
    path = write(tmp_path, "name;n\n'Zoë;\n''Z''';1\n", encoding="latin-1")
    assert read_csv(
        spark, path, sep=";", quote="'", encoding="ISO-8859-1"
    ).collect() == [("Zoë;\n'Z'", 1)]


@pytest.mark.usefixtures("any_splits")
def test_malformed_quote_does_not_affect_other_records(spark, tmp_path):
    records = {
        '1,"first\n99,ghost,7.0\nlast",1': (1, "first\n99,ghost,7.0\nlast", "1"),
        '2,"never closed,2': None,
        "3,plain,3": (3, "plain", "3"),
        '4,5" disk,4': (4, '5" disk', "4"),
        '5,x,"open in the last field': None,
        '6,"",6': (6, None, "6"),
        '7,disk of 5",7': (7, 'disk of 5"', "7"),
        '8,"two\nlines","and\n\nthree"': (8, "two\nlines", "and\n\nthree"),
        '9,surplus,field,"and\n98,ghost,7.0\nlines"': None,
        '10,"stray before a quoted field': None,
        '11,"a\n""b""",11': (11, 'a\n"b"', "11"),
        '12,"cut o': None,
    }
    table = open_csv(
        spark,
        write(tmp_path, "\n".join(["id,name,n", *records])),
        "id int, name string, n string",
    )
    assert sorted(table.rows.collect()) == list(filter(None, records.values()))
    assert Counter(row.record for row in table.malformed.collect()) == {
        raw: 1 for raw in records if not records[raw]
    }


@pytest.mark.usefixtures("any_splits")
def test_random_valid_files_match_python_csv_reader(spark, tmp_path):
    rng, expected = random.Random(0), Counter()

    def make_field():
        content = "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\n", "\r\n", " ", "é", "\\", "#"],
                k=rng.randint(0, 4),
            )
        )
        needs_quoting = content.startswith('"') or "," in content or "\n" in content
        return (
            '"' + content.replace('"', '""') + '"'
            if needs_quoting or rng.random() < 0.2
            else content
        )

    for part in range(5):
        line_sep = rng.choice(["\n", "\r\n"])
        content = line_sep.join(
            [
                "a,b,c",
                *(f"{make_field()},{make_field()},{make_field()}" for _ in range(150)),
            ]
        )
        write(tmp_path, content + line_sep * (part % 2), f"parts.csv/{part}")
        expected.update(
            map(tuple, list(csv.reader(io.StringIO(content, newline="")))[1:])
        )
    rows = (
        read_csv(spark, f"{tmp_path}/parts.csv", "a string, b string, c string")
        .fillna("")
        .collect()
    )
    assert Counter(rows) == expected and expected.total() == 750


@pytest.mark.usefixtures("any_splits")
def test_skips_header_and_leading_lines_by_position(spark, tmp_path):
    assert Counter(
        read_csv(spark, write(tmp_path, "a,b\nx,y\na,b\nx,y\n")).collect()
    ) == {("x", "y"): 2, ("a", "b"): 1}
    for part in "12":
        write(
            tmp_path,
            f'"Export {part}, never closed and long\n\na,b\n{part},y"\na,b\n',
            f"titled.csv/{part}",
        )
    rows = read_csv(spark, f"{tmp_path}/titled.csv", skip_lines=2).collect()
    assert sorted(rows) == [("1", 'y"'), ("2", 'y"'), ("a", "b"), ("a", "b")]


@pytest.mark.usefixtures("any_splits")
def test_quote_not_closed_within_max_record_bytes_is_malformed(spark, tmp_path):
    path = write(tmp_path, 'a,b\n0,"open\n' + "1,plain\n" * 100 + '2,inch"\n')
    assert open_csv(spark, path, "a int, b string", max_record_bytes=100).count() == (
        101,
        1,
    )


def test_parses_custom_number_and_date_formats_regardless_of_time_zone(spark, tmp_path):
    lines = [
        "1.234,5;28.03.2021 02:30;28.03.2021 23:59",
        "1,2,3;;",
        "1;03/28/2021 02:30;",
        "-1,0E-3;NA;",
    ]
    options = {
        "header": False,
        "sep": ";",
        "decimal": ",",
        "thousands": ".",
        "date_format": "dd.MM.yyyy HH:mm",
    }
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        table = open_csv(
            spark,
            write(tmp_path, "\n".join(lines)),
            "x double, at timestamp_ntz, day date",
            **options,
        )
        rows = sorted(table.rows.collect())
        reasons = {row.reason for row in table.malformed.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == [
        (-0.001, None, None),
        (1234.5, datetime(2021, 3, 28, 2, 30), date(2021, 3, 28)),
    ]
    assert reasons == {"unreadable number in x", "unreadable date in at"}


def test_columns_without_a_header_are_named_or_numbered(spark, tmp_path):
    path = write(tmp_path, "1;2,5;1.5\n2;3;2\n")
    inferred_df = read_csv(spark, path, header=False, sep=";", decimal=",")
    assert (
        inferred_df.dtypes == [("c0", "bigint"), ("c1", "double"), ("c2", "string")]
        and inferred_df.count() == 2
    )
    assert read_csv(
        spark, path, "z int, x int", sep=";", names=["x", "y", "z"]
    ).collect() == [(2, 2)]
    for options in {"delimiter": ";"}, {"sep": '"'}, {"decimal": ""}, {"skip_lines": 5}:
        with pytest.raises(ValueError):
            open_csv(spark, path, **options)


def test_reports_incomplete_input_and_rejects_missing_key_columns(spark, tmp_path):
    write(
        tmp_path,
        "SK_ID_CURR,TARGET,APP_DATE\n1,0,2022-03-04\nx,1,\n",
        "in/application_train.csv",
    )
    write(tmp_path, "SK_ID_BUREAU,SK_ID_CURR\n7,1\n8,1\n", "in/bureau.csv")
    (row,) = features.csv_folder_to_features(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).collect()
    assert (row.sk_id_curr, row.bureau_count, row.prev_app_count) == (1, 2, None)
    reports = read_tables(
        spark, f"{tmp_path}/out", ["malformed_records", "skipped_files"]
    )
    assert (
        reports["malformed_records"].first().record,
        reports["skipped_files"].count(),
    ) == ("x,1,", 6)
    main(["class_weights", f"{tmp_path}/in", f"{tmp_path}/job", "--csv"])
    assert read_table(spark, f"{tmp_path}/job", "class_weights_result").count() == 1
    write(tmp_path, "SK_ID_BUREAU\n7\n", "in/bureau.csv")
    with pytest.raises(ValueError, match="bureau.csv lacks the required columns"):
        features.csv_folder_to_features(spark, f"{tmp_path}/in")


@pytest.mark.parametrize("sep", ["|", ".", "\t", "d"])
def test_quoted_and_unquoted_records_are_split_identically(spark, tmp_path, sep):
    records = [
        ["a", "b", "c"],
        [" x", "", "NA"],
        ['" x"', '""', "NA"],
        ["x", "", "", ""],
        ['"x"', "", "", ""],
        ["x"],
    ]
    write(tmp_path, "".join(sep.join(fields) + "\n" for fields in records), "table.csv")
    table = open_csv(
        spark,
        f"{tmp_path}/table.csv",
        "a string, b string, c string",
        sep=sep,
        missing_markers=(),
    )
    assert table.rows.collect() == [(" x", None, "NA")] * 2 and table.count() == (2, 3)
