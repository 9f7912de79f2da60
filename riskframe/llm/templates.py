"""Extract the main text of web pages by removing site templates (boilerplate).

Every element subtree is hashed, Spark counts the pages per host that contain each hash, and recurring subtrees
are removed. Markup heuristics handle what frequency cannot: rotating ads, comments and single-page hosts.
A template must appear on a minimum fraction of its host's pages, so the number of templates per host is bounded
by the average number of subtrees per page divided by that fraction, regardless of page count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, make_valid_utf8, struct

from riskframe.functions.expressions import column, aliased_columns
from riskframe.llm.frames import attach, pack, unpack, url_host
from riskframe.llm.html_tree import main_texts, subtree_hashes
from riskframe.llm.texts import make_batched_udf
from riskframe.runtime import materialize


def site_templates(
    pages: DataFrame,
    min_pages: int = 2,
    min_share: float = 0.01,
    site_wide_pages: int = 10,
    site_wide_share: float = 0.8,
    html: str = "html",
    url: str = "url",
) -> DataFrame:
    """Return the ``recurring`` subtree hashes for each ``host``, and the subset that is ``site_wide``.

    Each category requires both a minimum page count and a minimum share of the host's pages. Pages with identical
    content are counted once, and pages without a host are ignored.
    """
    if min_pages < 2 or not 0 < min_share <= 1:
        raise ValueError(
            f"Expected min_pages >= 2 and 0 < min_share <= 1, not {min_pages} and {min_share}"
        )
    hashes = make_batched_udf(subtree_hashes, "array<bigint>")(_html_as_utf8(html))
    hashes_df = pages.select(
        url_host(column(url)).alias("host"), hashes.alias("hashes")
    ).where("host IS NOT NULL")
    hashes_df = materialize(hashes_df.distinct())
    hash_counts_df = (
        hashes_df.select("host", explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
    )
    page_counts_df = hashes_df.groupBy("host").agg(count("*").alias("pages"))
    is_site_wide = f"count >= greatest({site_wide_pages}, {site_wide_share} * pages)"
    return (
        attach(
            hash_counts_df.where(f"count >= {min_pages}"),
            page_counts_df,
            ["host"],
            "inner",
            "octet_length(host)",
        )
        .where(f"count >= {min_share} * pages")
        .groupBy("host")
        .agg(
            *aliased_columns(
                {
                    "recurring": "collect_list(hash)",
                    "site_wide": f"collect_list(IF({is_site_wide}, hash, NULL))",
                }
            )
        )
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    html: str = "html",
    url: str = "url",
) -> DataFrame:
    """Add or replace a ``text`` column with each page's main text; see ``Page.main_text`` for the rules.

    ``templates`` is the output of :func:`site_templates`, computed from ``pages`` by default. Character references
    are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line. Null or empty
    pages and pages without an article produce an empty string. Pages without a usable URL rely on markup alone.
    Long pages are parsed in full, in linear time. Duplicate rows get the same text, other columns pass through
    unchanged, and empty input gives empty output.
    """
    templates = (
        site_templates(pages, html=html, url=url) if templates is None else templates
    )
    size_sql = "octet_length(host) + 8 * (size(recurring) + size(site_wide))"
    joined_df = attach(
        pack(pages, host=url_host(column(url))),
        templates,
        ["host"],
        extra_bytes=size_sql,
    )
    template_cols = (
        expr(f"coalesce({name}, array()) AS {name}")
        for name in ("recurring", "site_wide")
    )
    page = struct(
        make_valid_utf8(column("row")[html].cast("string")).alias("html"),
        "host",
        *template_cols,
    )
    return unpack(
        joined_df.withColumn("text", make_batched_udf(main_texts, "string")(page)),
        "text",
    )


def _html_as_utf8(html: str) -> Column:
    return make_valid_utf8(column(html).cast("string"))
