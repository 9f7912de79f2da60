"""Finding and removing benchmark text in training documents.

Words are runs of letters, digits and non-ASCII characters, with A to Z in lower case. The benchmark becomes a
suffix automaton that every document is streamed through where it lies, so the corpus is never shuffled. A large
benchmark becomes several, which tasks build and store, and which are applied in turn within the same single scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from riskframe.functions.expressions import column, aliased_columns, quoted
from riskframe.llm.frames import pack, unpack
from riskframe.llm.mapped_files import build_and_share
from riskframe.llm.spans import replace_spans
from riskframe.llm.suffix_automaton import SuffixAutomaton, scan
from riskframe.llm.texts import make_batched_udf
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SPANS = "array<struct<start: int, end: int>>"
_MATCHES = f"""n_words bigint, longest_match bigint, item_ids array<string>,
    word_spans {_SPANS}, spans {_SPANS}, matches_again boolean"""
_HIT_WORDS = (
    "aggregate(found.word_spans, 0L, (total, span) -> total + span.end - span.start)"
)


class Benchmark:
    """Test items to look for: ``window`` consecutive words of an item, or all of a shorter one.

    Items without words match nothing, an item without an id is matched but not named, and an empty benchmark leaves
    all documents clean. Building an automaton takes about a hundred times its items' size in memory, so items beyond
    ``automaton_bytes`` are dealt into further automata.
    """

    def __init__(
        self,
        items: DataFrame,
        window: int = 10,
        text: str = "text",
        item_id: str = "item_id",
        automaton_bytes: int = 8 * 2**20,
    ):
        if window < 1:
            raise ValueError(f"window must be at least 1, not {window}")
        self._items = items.select(
            column(item_id).cast("string"), column(text).cast("string")
        ).toDF("id", "text")
        size = self._items.selectExpr(
            "coalesce(sum(octet_length(concat_ws(' ', id, text))), 0)"
        ).first()[0]
        self._window = window
        self._shares = max(1, math.ceil(size / automaton_bytes))

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Mark where documents repeat the benchmark.

        Adds ``n_words``, ``n_hit`` (the words inside matches), ``longest_match`` (in words, however short),
        ``item_ids`` (distinct, as sorted strings) and the ``spans`` of hit words, replacing columns of those names.
        Null and empty texts have no words, and very long ones are read whole in linear time. Each row is judged alone,
        repeated or not, so an empty table stays empty.
        """
        outputs = {
            "n_words": "found.n_words",
            "n_hit": _HIT_WORDS,
            "longest_match": "found.longest_match",
            "item_ids": "sort_array(array_distinct(array_compact(found.item_ids)))",
            "spans": "found.spans",
        }
        found = self._scan(pack(docs, text=column(text).cast("string")))
        return unpack(found.select("row", *aliased_columns(outputs)), *outputs)

    def remove(
        self, docs: DataFrame, max_coverage: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Cut the spans of :meth:`find` out of the texts; clean rows and other columns stay as they are.

        A document goes altogether if more than ``max_coverage`` of its words are hit, or if the cuts bring words
        together that match again. Null and empty texts are clean, and an empty table stays empty.
        """
        found = self._scan(pack(docs, text=column(text).cast("string")))
        row = column("row")
        clean = found.where(
            f"{_HIT_WORDS} <= {max_coverage} * found.n_words AND NOT found.matches_again"
        )
        shortened = expr(
            f"IF(size(found.spans) > 0, {replace_spans('text', 'found.spans', repr(''))}, NULL)"
        )
        return unpack(
            clean.select(
                row.withField(quoted(text), coalesce(shortened, row[text])).alias("row")
            )
        )

    def _scan(self, rows: DataFrame) -> DataFrame:
        """Add what is ``found`` in the ``text`` of rows."""
        return rows.withColumn("found", self._scanner(column("text")))

    @cached_property
    def _scanner(self) -> Callable[[Column], Column]:
        items = self._items.distinct()
        build = partial(_build_automaton, self._window)
        automata = (
            [build(items.toArrow())]
            if self._shares == 1
            else build_and_share(items, self._shares, build)
        )
        return make_batched_udf(partial(scan, automata), _MATCHES)


def _build_automaton(window: int, items: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(
        items["id"].combine_chunks(), items["text"].combine_chunks(), window
    )
