from collections import Counter

from riskframe.operators.models import read_metadata
from riskframe.plans.end_to_end import raw_tables_to_scores, select_wide_client_features
from riskframe.sources.tables import read_table
from tests.builders import auc


def test_pipeline_saves_model_and_scores_from_raw_tables(
    spark, large_data_dir, tmp_path
):
    scores = raw_tables_to_scores(spark, large_data_dir, str(tmp_path)).toPandas()
    assert Counter(scores["split"]) == {
        "train": 9000,
        "val": 3000,
        "test": 3000,
        "new": 3000,
    }
    assert scores["score"].between(0, 1).all()
    assert (
        scores["target"].isna() == (scores["source_table"] == "application_test")
    ).all()
    held_out = scores[scores["split"].isin(["val", "test"])]
    applications = (
        read_table(spark, large_data_dir, "application_train")
        .toPandas()
        .set_index("sk_id_curr")
    )
    numeric_features = (
        applications.loc[held_out["sk_id_curr"]].select_dtypes("float64").fillna(0)
    )
    univariate_aucs = [
        abs(auc(held_out["target"], numeric_features[name]) - 0.5) + 0.5
        for name in numeric_features
    ]
    assert auc(held_out["target"], held_out["score"]) > max(0.7, *univariate_aucs)

    selected = (
        read_table(spark, str(tmp_path), "feature_selection")
        .where("outcome = 'selected'")
        .collect()
    )
    features = read_metadata(spark, f"{tmp_path}/model")["feature_names"]
    assert {row.feature for row in selected} == set(features)
    assert len(features) <= 50 and not {"sk_id_curr", "target"} & set(features)
    expected_counts = {
        "client_features": 18000,
        "evaluation/summary": 2,
        "new_scores": 3000,
        "score_stability": 1,
    }
    assert {
        name: read_table(spark, str(tmp_path), name).count() for name in expected_counts
    } == expected_counts
    assert (
        spark.read.parquet(f"{tmp_path}/client_features.parquet/split=val").count()
        == 3000
    )


def test_selects_at_most_fifty_features_from_wide_table(
    spark, small_data_dir, tmp_path
):
    audit = select_wide_client_features(spark, small_data_dir, str(tmp_path)).toPandas()
    selected = (
        audit[audit["outcome"] == "selected"]
        .sort_values("importance_rank")["feature"]
        .tolist()
    )
    assert len(audit) > 500 and 0 < len(selected) <= 50
    assert read_table(spark, str(tmp_path), "selected_features").columns == [
        "sk_id_curr",
        "target",
        *selected,
    ]
