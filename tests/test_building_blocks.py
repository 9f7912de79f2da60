"""Test ordering, quantiles, joins and splits against reference computations on skewed data."""

from collections import Counter
from datetime import datetime, timedelta
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import joins, quantiles
from riskframe.operators.joins import (
    LookupTable,
    merge_tables,
    null_safe_join,
    skew_safe_join,
)
from riskframe.operators.ordering import (
    RANGE_PARTITION_ID,
    PartitionedOrdering,
    with_position,
)
from riskframe.operators.quantiles import column_quantiles, grouped_quantiles
from riskframe.operators.splits import make_stratified_folds, split_at_random
from riskframe.plans import loading
from riskframe.streaming import append_stream
from tests.builders import INF, NAN, make_examples, numbers, make_classification_data

pytestmark = pytest.mark.usefixtures("small_slices")


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(1)
    group = np.where(rng.random(6000) < 0.5, 0, rng.integers(1, 400, 6000))
    value = np.where(rng.random(6000) < 0.4, 7.0, rng.normal(0, 1e4, 6000))
    return pd.DataFrame({"id": np.arange(6000), "group": group, "value": value})


def test_positions_match_pandas_sort(spark, skewed):
    actual = (
        with_position(spark.createDataFrame(skewed), ["value", "id"], ["group"])
        .toPandas()
        .set_index("id")
    )
    expected = skewed.sort_values(["value", "id"]).groupby("group").cumcount()
    assert actual["position"].to_dict() == expected.to_dict()
    assert (
        actual["group_size"].to_dict()
        == skewed.groupby("group")["id"].transform("size").to_dict()
    )


def test_skewed_group_is_split_into_small_range_partitions(spark, skewed):
    df = spark.createDataFrame(skewed)
    sizes = (
        PartitionedOrdering.sample(df, ["value", "id"], ["group"])
        .slice(df)
        .groupBy(RANGE_PARTITION_ID)
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < len(skewed) / 20


def test_small_groups_are_not_range_partitioned(spark, skewed):
    assert (
        PartitionedOrdering.sample(
            spark.createDataFrame(skewed).where("group > 0"), ["id"], ["group"]
        ).boundaries
        == ()
    )


def test_column_quantiles_are_exact_after_multiple_refinement_passes(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_PASS", 8)
    pdf = skewed.assign(crowded=1e9 + skewed["id"] * 1e-6)
    probabilities = [0, 0.05, 0.5, 0.731, 1]
    actual = column_quantiles(
        spark.createDataFrame(pdf), ["value", "crowded"], probabilities
    )
    for name in ("value", "crowded"):
        assert actual[name].count == len(pdf)
        assert actual[name].values == pytest.approx(
            np.quantile(pdf[name], probabilities), rel=1e-15, abs=1e-9
        )


def test_approximate_quantiles_are_within_rank_error(spark, skewed):
    probabilities = [0.05, 0.25, 0.5, 0.95]
    estimates = column_quantiles(
        spark.createDataFrame(skewed), ["value"], probabilities, rank_error=0.01
    )["value"].values
    for probability, estimate in zip(probabilities, estimates, strict=True):
        assert (skewed["value"] < estimate).mean() <= probability + 0.01
        assert (skewed["value"] <= estimate).mean() >= probability - 0.01


def test_columns_without_finite_values_have_no_quantiles(spark):
    assert column_quantiles(numbers(spark, None, NAN, INF), ["x"], [0.5]) == {}


def test_grouped_quantiles_are_exact(spark, skewed):
    actual = grouped_quantiles(
        spark.createDataFrame(skewed), ["group"], "value", [0.1, 0.5]
    ).collect()
    assert len(actual) == skewed["group"].nunique()
    for group, count, values in actual:
        group_values = skewed.loc[skewed["group"] == group, "value"]
        assert (count, values) == (
            len(group_values),
            pytest.approx(np.quantile(group_values, [0.1, 0.5])),
        )


@pytest.mark.parametrize("broadcast_keys", [100, 2])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salting_hot_keys_preserves_join_result(
    spark, monkeypatch, how, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 40)
    monkeypatch.setattr(joins, "KEY_SAMPLE_FRACTION", 1.0)
    left_keys = [1] * 300 + [None] * 200 + [9] * 100 + [2, 2, 3, 4]
    right_keys = [2] * 300 + [8] * 100 + [1, 1, None, 3]
    left = spark.createDataFrame(list(enumerate(left_keys)), "a int, key int")
    right = spark.createDataFrame(list(enumerate(right_keys)), "b int, key bigint")
    joined_df = skew_safe_join(left, right, ["key"], how)
    assert Counter(joined_df.collect()) == Counter(
        null_safe_join(left, right, ["key"], how).collect()
    )


@pytest.mark.parametrize("broadcast_keys", [100, 10])
def test_all_hot_keys_are_salted(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 50)
    monkeypatch.setattr(joins, "KEY_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "null_safe_join", join_spy := Mock(wraps=null_safe_join))
    left = spark.range(40_000).selectExpr("id", "id % 80 AS key")
    right = spark.range(80).toDF("key")
    assert skew_safe_join(left, right, ["key"]).count() == 40_000
    salt_buckets = join_spy.call_args.args[0].groupBy("key", "_lane").count().collect()
    assert Counter(bucket.key for bucket in salt_buckets) == dict.fromkeys(
        range(80), 10
    )
    assert max(bucket["count"] for bucket in salt_buckets) < 100


def test_skew_safe_join_supports_streaming_input(spark, tmp_path):
    spark.range(100).selectExpr("id", "nullif(id % 3, 0) AS key").write.parquet(
        f"{tmp_path}/in"
    )
    stream_df = spark.readStream.schema("id long, key long").parquet(f"{tmp_path}/in")
    codes_df = spark.range(2).selectExpr("id AS key", "7 AS code")
    append_stream(
        skew_safe_join(stream_df, codes_df, ["key"]), f"{tmp_path}/out"
    ).awaitTermination()
    actual = spark.read.parquet(f"{tmp_path}/out").select("key", "code").collect()
    assert Counter(actual) == {(None, None): 34, (1, 7): 33, (2, None): 33}


def test_large_lookup_is_joined_without_collecting_to_driver(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", 5)
    lookup = LookupTable(spark.range(20).selectExpr("id", "2 * id AS twice"), ["id"])
    assert not lookup.is_small
    assert sorted(lookup.join(spark.range(18, 30)).collect()) == [(18, 36), (19, 38)]


def test_merge_matches_null_keys_fans_out_duplicates_and_suffixes_conflicting_columns(
    spark,
):
    main_df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (3, "c")], "key int, note string"
    )
    secondary_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (None, "z"), (4, "w")], "other_key int, note string"
    )
    merged_df = merge_tables(main_df, [secondary_df], [("key", "other_key")])
    assert merged_df.columns == ["key", "note_main", "note_secondary"]
    assert set(merged_df.collect()) == {
        (1, "a", "x"),
        (1, "a", "y"),
        (None, "b", "z"),
        (3, "c", None),
    }
    with pytest.raises(ValueError, match="lacks"):
        merge_tables(main_df, [secondary_df], ["key"])


@pytest.fixture(scope="module")
def applications(spark):
    start = datetime(2022, 1, 1)
    rows = [
        (key, int(key % 10 == 0), start + timedelta(key % 37) if key % 50 else None)
        for key in range(203)
    ]
    return spark.createDataFrame(
        rows, "sk_id_curr bigint, target int, app_date timestamp_ntz"
    )


def test_random_split_has_exact_stratified_sizes_regardless_of_row_order(applications):
    split = split_at_random(applications).collect()
    sizes = Counter((row.split, row.target) for row in split)
    assert [(sizes[name, 0], sizes[name, 1]) for name in ("train", "val", "test")] == [
        (108, 13),
        (37, 4),
        (37, 4),
    ]
    assert set(
        split_at_random(applications.repartition(5, "app_date")).collect()
    ) == set(split)
    assert set(split_at_random(applications, seed=1).collect()) != set(split)


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(0, {}), (1, {"test": 1}), (100, {"train": 60, "val": 20, "test": 20})],
)
def test_random_split_without_labels(spark, tmp_path, rows, sizes):
    spark.range(rows).toDF("sk_id_curr").write.parquet(
        f"{tmp_path}/application_test.parquet"
    )
    assert (
        Counter(
            row.split for row in loading.split_random(spark, str(tmp_path)).collect()
        )
        == sizes
    )


def test_time_split_holds_out_latest_rows_and_null_dates(spark, applications, tmp_path):
    applications.write.parquet(f"{tmp_path}/application_train.parquet")
    split = (
        loading.split_by_time(spark, str(tmp_path))
        .toPandas()
        .sort_values(["app_date", "sk_id_curr"])
    )
    assert set(split["split"].iloc[162:]) == {"test"}
    assert Counter(split["split"].iloc[:162]) == {"train": 111, "val": 51}


@pytest.mark.parametrize("seed", [42, None])
def test_folds_are_stratified_and_report_correct_class_counts(spark, seed):
    examples = make_examples(spark, *make_classification_data(203))
    folds = make_stratified_folds(examples, 5, seed)
    held_out_pdfs = [fold.held_out.rows.toPandas() for fold in folds]
    assert sorted(pd.concat(held_out_pdfs)["row_id"]) == list(range(203))
    for fold, rows in zip(folds, held_out_pdfs, strict=True):
        assert fold.held_out.class_counts == Counter(rows["target"])
        assert fold.train.class_counts == Counter(fold.train.rows.toPandas()["target"])
    for label in (0, 1):
        assert np.ptp([fold.held_out.class_counts[label] for fold in folds]) <= 1
        fold_ids = (
            pd.concat(held_out_pdfs)
            .query(f"target == {label}")
            .sort_values("row_id")["fold"]
            .tolist()
        )
        contiguous_fold_ids = [
            5 * position // len(fold_ids) for position in range(len(fold_ids))
        ]
        assert (fold_ids == contiguous_fold_ids) == (seed is None)


def test_later_quantile_passes_skip_resolved_columns(spark, monkeypatch):
    monkeypatch.setattr(
        quantiles, "stack_cells", stack_spy := Mock(wraps=quantiles.stack_cells)
    )
    df = spark.range(5001).selectExpr(
        "DOUBLE(id % 2) AS flag", "IF(id = 0, DOUBLE('nan'), id) AS amount"
    )
    assert column_quantiles(df, ["flag", "amount"], [0.5]) == {
        "flag": (5001, [0]),
        "amount": (5000, [2500.5]),
    }
    assert [call.args[1] for call in stack_spy.call_args_list] == [
        ["flag", "amount"],
        ["amount"],
    ]
