"""Predefined reports over a directory of corpus tables, each a function of ``(spark, data_dir)``.

Each report applies one operator to a whole table and summarizes its spans, ids and bytes as counts and SHA-256
digests, which are small enough to store and compare between runs. The ``_SQL`` constants are independent DuckDB
reference implementations used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskframe.llm import pii_kinds, secret_scan
from riskframe.llm.bpe import Tokenizer
from riskframe.llm.credentials import build_synthetic_credentials_table
from riskframe.llm.decontamination import Benchmark
from riskframe.llm.embeddings import near_duplicate_vectors
from riskframe.llm.frames import attach
from riskframe.llm.minhash import near_duplicates
from riskframe.llm.passages import remove_repeated_passages
from riskframe.llm.periodic import find_runs
from riskframe.llm.pii import PiiModel
from riskframe.llm.quality import score_quality
from riskframe.llm.secret_scan import SecretScanner
from riskframe.llm.templates import extract_main_text
from riskframe.llm.toxicity import ToxicityModel
from riskframe.sources.tables import read_repartitioned, read_table

# Hold out 20% of the documents from training for classifier evaluation.
HELD_OUT = "crc32(STRING(doc_id)) % 5 = 0"


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base kinds, and all spans as ``kind:start:end``."""
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    return _span_report(PiiModel.fit(docs).find(docs), pii_kinds.BASE_KINDS)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document in the same layout as the PII report, plus the highest learned-format score.

    Formats are learned from credentials named in the corpus and from synthetic examples of published formats.
    """
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    scanned_docs = SecretScanner.fit(
        docs, build_synthetic_credentials_table(spark)
    ).find(docs)
    n_inferred_expr = f"BIGINT(size(filter(found, span -> span.kind = '{secret_scan.INFERRED}'))) AS n_inferred"
    return _span_report(
        scanned_docs,
        secret_scan.BASE_KINDS,
        n_inferred_expr,
        "array_max(found.score) AS format_score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    return (
        Benchmark(read_table(spark, data_dir, "benchmark"))
        .find(docs)
        .selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "BIGINT(size(item_ids)) AS n_items",
            "sha2(array_join(item_ids, ','), 256) AS items_sha256",
            "n_hit > 0 AS contaminated",
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates(read_repartitioned(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, using source as the host and language as the path."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT {HELD_OUT}")
    scored = score_quality(
        read_repartitioned(spark, data_dir, "documents"),
        labels,
        [col("source"), col("lang")],
    )
    return _with_predictions(scored, "score >= 0.5 AS kept", "text_score", "site_prior")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded bytes."""
    round_trip_col = Tokenizer.load().round_trip(col("text")).alias("coded")
    tokens = (
        read_repartitioned(spark, data_dir, "documents")
        .select("doc_id", round_trip_col)
        .select("doc_id", "coded.*")
    )
    return tokens.selectExpr(
        "doc_id",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    return remove_repeated_passages(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's links to near duplicates with the same label, its cluster, and whether to keep it."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    return _with_predictions(
        fit_toxicity_model(spark, data_dir).score(docs), "n_toxic_windows"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_repartitioned(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "BIGINT(length(text)) AS n_chars"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its most repeated run, and digests of the runs and collapsed text.

    Ties go to the first run. The top-run columns are null for documents with no runs.
    """
    repeats_more_expr = "run.length * best.period > best.length * run.period"
    top_run_expr = f"aggregate(runs, get(runs, 0), (best, run) -> IF({repeats_more_expr}, run, best))"
    run_lines_expr = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    return (
        find_runs(docs.select("doc_id", "text"))
        .withColumn("top", expr(top_run_expr))
        .selectExpr(
            "doc_id",
            "BIGINT(size(runs)) AS n_runs",
            "top.*",
            "1000 * top.length DIV top.period AS exponent_milli",
            f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def fit_toxicity_model(
    spark: SparkSession, data_dir: str, max_examples: int = 400_000
) -> ToxicityModel:
    """Train a toxicity model on labelled documents outside the holdout set. Conflicting labels resolve to toxic.

    Larger training sets are downsampled to about ``max_examples`` by hashing the id. The default keeps the
    labels small enough to broadcast, so joining them to their texts does not shuffle the corpus.
    """
    labels = read_table(spark, data_dir, "labels").where(
        f"NOT {HELD_OUT} AND toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.where(
        f"pmod(xxhash64(doc_id), {max(labels.count(), 1)}) < {max_examples}"
    )
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    return ToxicityModel.fit(attach(docs, labels, ["doc_id"], "inner"))


def _span_report(
    docs: DataFrame, base_kinds: tuple[str, ...], *extra_exprs: str
) -> DataFrame:
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return docs.withColumnRenamed("spans", "found").selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(found, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans(f'filter(found, span -> span.kind IN {base_kinds})')}, 256) AS base_sha256",
        f"{format_spans('found')} AS spans",
        *extra_exprs,
    )


def _with_predictions(scored: DataFrame, *extra_exprs: str) -> DataFrame:
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        "INT(score >= 0.5) AS predicted",
        *extra_exprs,
    )


_LOWERCASED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CONTAMINATION_SQL = rf"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, least(10, len(words)) AS width FROM items WHERE len(words) > 0)
),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (width, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([hash(words[i:i + 4]) FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT source, target
    FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reach AS (SELECT doc_id, doc_id AS other FROM docs UNION SELECT doc_id, target FROM reach JOIN links ON other = source)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
