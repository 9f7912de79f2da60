"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns and updates ``n_chars``
when the text changes. Rows with null or empty text pass through every stage and produce no tokens. Nulls in other
columns are preserved regardless of column name, and long texts are never truncated. Near-duplicate removal also
deduplicates identical rows, unless their text is null or blank. Empty input produces empty output.

If the session has no Arrow batch size configured, the stages set a small one, which must stay in effect until their
output is written. :func:`run` unsets it when it finishes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from riskframe.functions.columns import deduplicate_names, has_columns
from riskframe.llm.bpe import Tokenizer
from riskframe.llm.decontamination import Benchmark
from riskframe.llm.jobs import fit_toxicity_model
from riskframe.llm.minhash import drop_near_duplicates
from riskframe.llm.pii import PiiModel
from riskframe.runtime import generate_shared_path
from riskframe.sources.sinks import save_and_reload
from riskframe.sources.tables import read_repartitioned, read_table

# Keep batches small: each task buffers several off-heap, in both the executor and its Python worker.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    _use_small_batches(spark)
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of benchmark text."""
    _use_small_batches(spark)
    return _transform_texts(
        docs, Benchmark(read_table(spark, sf_dir, "benchmark")).remove
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``."""
    return _transform_texts(docs, PiiModel.fit(docs).redact)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input text)."""
    _use_small_batches(spark)
    return docs.select(
        "doc_id", "text", Tokenizer.load().round_trip(col("text")).alias("coded")
    ).selectExpr(
        "doc_id",
        "coded.ids AS token_ids",
        "BIGINT(size(coded.ids)) AS n_tokens",
        "coded.decoded = BINARY(coalesce(STRING(text), '')) AS round_trip",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", cut_benchmark_text),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, saving each output under its stage name and reloading it for the next stage."""
    base_dir = output_dir or generate_shared_path(spark, "corpus")
    docs = read_repartitioned(spark, sf_dir, "documents")
    has_custom_batch_size = spark.conf.get(BATCH_SETTING, None) is not None
    try:
        for name, stage in STAGES:
            docs = save_and_reload(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    finally:
        if not has_custom_batch_size:
            spark.conf.unset(BATCH_SETTING)
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def _transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if not has_columns(docs, "n_chars"):
        return transform(docs)
    (old_length_column,) = deduplicate_names(["length_before"], docs.columns)
    transformed_df = transform(docs.withColumn(old_length_column, F.length("text")))
    length = F.length("text")
    n_chars = when(length != col(old_length_column), length).otherwise(col("n_chars"))
    return transformed_df.withColumn("n_chars", n_chars).drop(old_length_column)
