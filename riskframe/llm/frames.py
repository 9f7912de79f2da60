"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from riskframe.functions.expressions import column
from riskframe.operators.joins import null_safe_join, skew_safe_join
from riskframe.runtime import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
ROW_BYTES = 64
FILTER_WORDS = MAX_BROADCAST_BYTES // ROW_BYTES
MAX_KEYS_PER_WORD = 32

_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?(\[[^\]/]*+\]|[^/?#:\s]++)[^/?#]*+(?:/([^/?#]++)/)?"


def pack(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``working_cols``."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack(packed: DataFrame, *outputs: str) -> DataFrame:
    """Restore the input columns and append ``outputs``, replacing any columns of the same name."""
    output_names = {name.lower() for name in outputs}
    input_names = packed.schema["row"].dataType.names
    flattened = packed.select("row.*", *outputs).toDF(
        *(f"c{i}" for i in range(len(input_names))), *outputs
    )
    passthrough = (
        col(f"c{i}").alias(name)
        for i, name in enumerate(input_names)
        if name.lower() not in output_names
    )
    return flattened.select(*passthrough, *outputs)


def attach(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    extra_bytes: str = "0",
    sparse: bool = False,
) -> DataFrame:
    """Join a lookup table with one row per key, using a broadcast join if it is small and a skew-safe join otherwise.

    ``extra_bytes`` is a SQL expression for a lookup row's size beyond a few fixed-width columns. Set ``sparse`` when
    few rows match and the join keys have the same types on both sides. A Bloom filter then keeps most unmatched
    rows out of the shuffle, unless the lookup table has so many keys that nearly all rows would pass the filter.
    """
    lookup = materialize(lookup)
    num_keys, estimated_bytes = lookup.selectExpr(
        "count(*)", f"coalesce(sum({ROW_BYTES} + {extra_bytes}), 0)"
    ).first()
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return null_safe_join(df, broadcast(lookup), keys, how)
    if not sparse or num_keys > FILTER_WORDS * MAX_KEYS_PER_WORD:
        return skew_safe_join(df, lookup, keys, how, unique_right=True)
    candidates, unmatched = _split_by_bloom_filter(
        df, lookup, keys, min(num_keys + 1, FILTER_WORDS)
    )
    joined = skew_safe_join(candidates, lookup, keys, how, unique_right=True)
    null_cols = (lit(None).alias(name) for name in lookup.drop(*keys).columns)
    return joined if how == "inner" else joined.union(unmatched.select("*", *null_cols))


def _split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``lookup`` and rows that definitely do not.

    Each key sets four bits in one of ``num_words`` 64-bit words, so the broadcast has at most that many rows.
    """
    key_hash = xxhash64(*map(column, keys))
    word_index = pmod(shiftright(key_hash, 24), lit(num_words))
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )
    bloom = lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = df.join(broadcast(bloom), word_index == column("_word"), "left")
    might_match = column("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(might_match).drop(*bloom.columns), joined.where(
        ~might_match
    ).drop(*bloom.columns)


def text_digest(name: str) -> Column:
    """Return a 128-bit digest of a text column, treating null as an empty string."""
    return unhex(
        substring(sha2(coalesce(column(name).cast("string"), lit("")), 256), 1, 32)
    )


def url_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _URL, 1)), lit(""))


def url_section(url: Column) -> Column:
    """Return the first directory in a URL path, or an empty string for top-level pages."""
    return regexp_extract(url, _URL, 2)
