import pytest

import corpus_pipeline
from riskframe.llm.bpe import Tokenizer
from riskframe.sources.sinks import save_and_reload
from tests.llm.builders import (
    collect_by_id,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(-1, 30)
CLEAN = generate_text(-2, 100)
LONG = generate_text(-3, 100_000)

# The toxic word and the email address are synthetic test data.
INJECTED_DOCUMENTS = {
    1000: f"{generate_text(-4, 80)} snivelwort",
    1001: CLEAN,
    1002: CLEAN,
    1003: replace_random_words(CLEAN, 0, 1),
    1004: f"{generate_text(-5, 80)} {QUESTION}",
    1005: QUESTION,
    1006: f"{generate_text(-6, 80)} jo@example.org",
    1007: None,
    1008: "",
    1009: LONG,
    None: generate_text(-7, 50),
}
EXPECTED_RETAINED_DOCUMENTS = {
    key: INJECTED_DOCUMENTS[key] for key in (1001, 1007, 1008, 1009, None)
}
EXPECTED_RETAINED_DOCUMENTS |= {
    1004: f"{generate_text(-5, 80)} ",
    1006: f"{generate_text(-6, 80)} [EMAIL]",
}


@pytest.fixture(autouse=True)
def default_batches(spark):
    yield
    spark.conf.unset(corpus_pipeline.BATCH_SETTING)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        key: generate_text(100 + key, 80) + " snivelwort" * (key % 8 == 0)
        for key in range(400)
    } | INJECTED_DOCUMENTS
    rows = [
        (key, text, None, "web", text and len(text) or None)
        for key, text in texts.items()
    ]
    save_and_reload(
        add_conflicting_columns(spark.createDataFrame([*rows, rows[1]], CORPUS_SCHEMA)),
        f"{path}/documents",
    )
    save_and_reload(
        spark.range(400).selectExpr("id AS doc_id", "INT(id % 8 = 0) AS toxic"),
        f"{path}/labels",
    )
    save_and_reload(
        spark.createDataFrame([(0, QUESTION)], "item_id bigint, text string"),
        f"{path}/benchmark",
    )
    return path


def test_pipeline_applies_each_stage_and_preserves_unaffected_data(
    spark, folder, tmp_path
):
    tokens_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_outputs)
    assert [df.count() for df in stage_outputs] == [361, 358, 357, 357]
    expected = {
        key: generate_text(100 + key, 80) for key in range(400) if key % 8
    } | EXPECTED_RETAINED_DOCUMENTS
    assert {
        key: row.text for key, row in collect_by_id(stage_outputs[-1]).items()
    } == expected
    assert stage_outputs[-1].where("n_chars != length(text)").count() == 0
    decoded = collect_by_id(
        tokens_df.withColumn("decoded", Tokenizer.load().decode(tokens_df.token_ids))
    )
    assert decoded.keys() == expected.keys()
    assert all(
        decoded[key].decoded.decode() == (text or "") for key, text in expected.items()
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in decoded.values()
    )


def test_duplicate_null_and_blank_texts_pass_every_stage(spark, folder):
    docs = spark.createDataFrame(
        [(1, None, None, None, None), (2, " ", None, None, 1)] * 2, CORPUS_SCHEMA
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert sorted(docs.select("doc_id", "n_tokens").collect()) == [
        (1, 0),
        (1, 0),
        (2, 1),
        (2, 1),
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, spark.createDataFrame([], CORPUS_SCHEMA), folder
        ).collect()
        == []
    )
