"""Passage deduplication within and across documents, using digests of content-defined chunks.

One aggregation finds the first occurrence of each digest, and only those are joined back to their documents;
every other chunk is implicitly a duplicate. This avoids skew: even a chunk found in a third of the corpus is reduced
to one row per task before the shuffle, and its digest is never used as a join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, struct, when, xxhash64

from riskframe.functions.expressions import column, quoted
from riskframe.llm.chunking import Chunker
from riskframe.llm.frames import pack, unpack
from riskframe.llm.texts import make_batched_udf
from riskframe.operators.joins import skew_safe_join

_OUTPUTS = {
    "n_chunks": "bigint",
    "n_repeated": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: int, end: int>>",
}


def remove_repeated_passages(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the first occurrence of each repeated passage, ordered by id and then position, and remove the rest.

    Repeats of at least ``chunker.min_words`` words are always removed, except for a few words at their boundaries;
    those shorter than ``chunker.run_words`` never are. Digests are 64-bit, and removal requires a run of repeated
    chunks, so a single hash collision cannot trigger it. Adds ``n_chunks``, ``n_repeated`` (characters in repeated
    passages, including first occurrences), ``n_removed`` and ``removed_spans`` (offsets into the input text),
    replacing existing columns with those names. Null and empty texts are unchanged. Null ids sort last, and rows that
    share an id are ordered by a hash of their text. Rows with the same id and text count as one document and each get
    the same result. Very long texts are chunked without truncation. Empty input returns an empty result.
    """
    text_col = column(text).cast("string")
    packed = pack(docs, id=column(doc_id), variant=xxhash64(text_col))
    first_occurrences = (
        packed.select("id", "variant", column("row")[text].cast("string").alias("text"))
        .mapInArrow(
            chunker.list_chunks,
            packed.select("id", "variant").schema.toDDL() + ", digests array<bigint>",
        )
        .selectExpr("id", "variant", "posexplode(digests) AS (number, digest)")
        .groupBy("digest")
        .agg(
            expr("min(struct(isnull(id), id, variant, number)) AS place"),
            expr("count(*) = 1 AS is_only"),
        )
        .groupBy("place.id", "place.variant")
        .agg(
            expr("collect_list(IF(is_only, place.number, NULL)) AS only"),
            expr("collect_list(IF(is_only, NULL, place.number)) AS repeated"),
        )
    )
    deduplicate_udf = make_batched_udf(
        chunker.cut_repeats,
        "text binary, " + ", ".join(map(" ".join, _OUTPUTS.items())),
    )
    input_text = column("row")[text].cast("string")
    udf_input = struct(
        input_text.alias("text"), "only", concat("only", "repeated").alias("first")
    )
    joined = skew_safe_join(
        packed, first_occurrences, ["id", "variant"], unique_right=True
    )
    result = joined.select("row", deduplicate_udf(udf_input).alias("cut"))
    updated_row = column("row").withField(
        quoted(text), when(input_text.isNotNull(), expr("STRING(cut.text)"))
    )
    return unpack(
        result.select(updated_row.alias("row"), *(f"cut.{name}" for name in _OUTPUTS)),
        *_OUTPUTS,
    )
