import html
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import jobs
from riskframe.llm.html_tree import Page
from riskframe.llm.templates import extract_main_text, site_templates
from tests.llm.builders import collect_by_id, generate_text, add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = {
    "<p>a &amp;lt; b&nbsp;&#233;\n c</p><p>d<b>e</b><br>f": "a &lt; b é c\n\nde f",
    "<p><b>open<br><p>next</p>": "open\n\nnext",
    '<script>x="</p><p>"</script><style>p{}</style><title>t</title><!-- <p>no --><p title="a>b">1 < 2</p>': "1 < 2",
    "<nav><p>menu</nav><div class='ad'>buy</div><article><h1>T</h1><p>x</p></article><footer>f": "T\n\nx",
    "<div>stray</div><main><p>x</p><aside>side</aside><form>join</form><div id=comments><p>first!</div></main>": "x",
    "<article><header><h1>T</h1><p>by me</p></header><p>x <span class=ad>a<span>b</span>c</span>y</p></article>": (
        "T\n\nx y"
    ),
    "<form><div class='has-sidebar'><main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main></div></form>": (
        "a\n\nb\n\nc\n\nd"
    ),
    "<article><p>same</p><p>same</p><p hidden>no</p><p><a href=x>link</a></p></article>": "same\n\nsame\n\nlink",
    "<div><a href=/>Home</a> <a href=/a>About</a></div><div><p>body text</p></div>": "body text",
    "<div><h1>T</h1><p>the story</div><div><p>a longer remark by a reader</div>": "T\n\nthe story",
    "<div><div class=x><p>most of the story is here</div><div class=x><p>end</div></div><section><p>remark": (
        "most of the story is here\n\nend"
    ),
    "<td><p>most of the story is here</p><ul><li>item</ul></td><div><p>remark": "most of the story is here\n\nitem",
    "<article class='post comments-open'><h1>T</h1><p>story</p><ol class=comment-list><li>remark": "T\n\nstory",
    "<div class=layout-sidebar-right><div><h1>T</h1><p>story</div><div class=sidebar-right><p>side": "T\n\nstory",
    "<form><nav>menu</nav><div><h1>T</h1><p>story</p></div><footer><p>a long line of small print</form>": "T\n\nstory",
    "<h1>Site</h1><div class=content-sidebar-wrap><article><h2>T</h2><p>story</article></div>": "T\n\nstory",
    "<div class=widget><h3>T</h3><p>the whole story</div><div class=widget><p>tags</div>": "T\n\nthe whole story",
    "<article><p>the longer opening</p><section id=market-share><p>up</section></article>": "the longer opening\n\nup",
    "<article><h2 id=related-work>A</h2><h2 class=section-header>B</h2><h2 id=cookies>C</h2><p>x": "A\n\nB\n\nC\n\nx",
    "<header><h2>Site</h2></header><article><section><header><h2>A</h2></header><p>x</section></article>": "A\n\nx",
    "<article><pre>x <span class=hljs-comment># a</span> <span class='token comment'># b</span></pre>": "x # a # b",
    "<article><p>story</p><div class=related-reading><a href=/a>Another</a></div></article>": "story",
    "<div><p>story</div><div id=comments><p>a remark far longer than the story</div>": "story",
    "<nav>only a menu</nav>": "",
    "plain text": "plain text",
    "<p>cut off <a href='": "cut off",
}


@pytest.mark.parametrize("source", SINGLE_PAGE_CASES)
def test_extracts_main_text_without_site_templates(source):
    assert Page(source).main_text((), ()) == SINGLE_PAGE_CASES[source]


def test_replaces_oversized_numeric_character_reference():
    assert Page(f"a&#{'9' * 5000};b").main_text((), ()) == "a\ufffdb"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <h1> <nav> <main> <svg> <a> </a> <!-- < > & x".split()
        )
    )
)
def test_parses_arbitrary_malformed_html(tokens):
    page = Page("".join(tokens))
    hashes = {element.hash for element in page.elements}
    assert all(
        text == text.strip()
        for text in (page.main_text((), ()), page.main_text(hashes, hashes))
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "<", "<a b='", "<span class=ad>", "<p>x</b>", "<main>x"]
)
def test_parses_deeply_nested_and_malformed_pages_in_linear_time(unit):
    assert len(Page(unit * 100_000).main_text((), ())) < 10**6


@pytest.mark.usefixtures("no_broadcasts")
def test_detects_unmarked_boilerplate_by_frequency(spark):
    def make_page(index, wrapper_tag):
        teaser = f"<div class=k{index}><p>{generate_text(-1 - index % 3, 40)}</p></div>"
        title, body = articles[index]
        return f"{teaser}<{wrapper_tag}><h2>{title}</h2><p>{body}<div>Like us!</div></{wrapper_tag}>"

    shared_line = "A line that several articles share."
    articles = [
        (generate_text(n, 5), generate_text(100 + n, 30) if n % 4 else shared_line)
        for n in range(12)
    ]
    rows = [(n, f"http://Plain.example/{n}", make_page(n, "div")) for n in range(12)]
    rows += [
        (100 + n, f"http://tagged.example/{n}", make_page(n, "article"))
        for n in range(12)
    ]
    rows += [
        (200 + n, "http://copies.example/", make_page(1, "div")) for n in range(12)
    ]
    actual = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id"
    )
    for index, blocks in enumerate(articles):
        assert actual[index].text == actual[100 + index].text == "\n\n".join(blocks)
    assert "\n\n".join(articles[1]) + "\n\nLike us!" in actual[200].text


def test_removes_suspected_boilerplate_with_recurring_structure_and_varying_text(spark):
    def make_page(page_id):
        advert = f"<div class=partner-promo>{generate_text(-1 - page_id, 5)}</div>"
        return f"<div class=content-sidebar-wrap><article><p>{generate_text(page_id, 30)}</p>{advert}</article></div>"

    rows = [
        (page_id, f"//{'many' if page_id else 'single'}.example/", make_page(page_id))
        for page_id in range(5)
    ]
    actual = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id"
    )
    assert all(
        actual[page_id].text == generate_text(page_id, 30) for page_id in range(1, 5)
    )
    assert actual[0].text == f"{generate_text(0, 30)}\n\n{generate_text(-1, 5)}"


def test_site_templates_match_reference_counts(spark, large_data_dir):
    pages_df = spark.read.parquet(f"{large_data_dir}/pages.parquet")
    hash_sets_by_host = defaultdict(set)
    for page in pages_df.collect():
        hashes = {
            h
            for element in Page(page.html).elements
            for h in (element.hash, element.shape)
        }
        hash_sets_by_host[urlsplit(page.url).hostname].add(frozenset(hashes - {None}))
    actual = collect_by_id(site_templates(pages_df), "host")
    assert actual.keys() == hash_sets_by_host.keys()
    for host, hash_sets in hash_sets_by_host.items():
        counts = Counter(h for hashes in hash_sets for h in hashes)
        for name, min_count in ("recurring", max(2, len(hash_sets) / 100)), (
            "site_wide",
            max(10, 0.8 * len(hash_sets)),
        ):
            assert sorted(actual[host][name]) == sorted(
                h for h, count in counts.items() if count >= min_count
            )


def test_extract_main_text_handles_edge_case_rows(spark):
    long_text = generate_text(0, 300_000)
    rows = [
        (0, None, "<p>a"),
        (1, "//h/", None),
        (2, "?", ""),
        (None, "//h/", "<p>b"),
        (4, "//h/", f"<p>{long_text}"),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows + rows, PAGE_SCHEMA)
    ).selectExpr("*", "1 AS text")
    actual = extract_main_text(pages_df).collect()
    assert len(actual) == 10 and all(row.host == "mine" for row in actual)
    assert {(row.page_id, row.text) for row in actual} == {
        (0, "a"),
        (1, ""),
        (2, ""),
        (None, "b"),
        (4, long_text),
    }
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_page_texts_job_returns_exact_article_text(spark, data_dir):
    report = collect_by_id(jobs.page_texts(spark, data_dir), "page_id")
    for page_id, page in collect_by_id(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    ).items():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )
        assert tuple(report[page_id]) == (page_id, page.url, text, len(text))
