"""Parse possibly malformed HTML into hashed elements and text blocks, and extract the main text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr html li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, and words in class, id and role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Generic words for a container's type or position. A name that adds only these to the above still marks boilerplate.
CONTAINER_WORDS = frozenset(
    """area bar block body bottom box buttons container inner item left links list main page panel post posts primary
    right secondary section site slot top unit wrap wrapper""".split()
)
# Some layouts also use these names, and the form tag, for containers that wrap the article itself.
LAYOUT_WORDS = frozenset("header menu modal nav sidebar widget".split())
ARTICLE_WORDS = frozenset({"article", "articlebody", "main"})

# Fractions of page-specific text: an element below the first is a teaser, and one above the second is article content.
MIN_ARTICLE_SHARE, MIN_BULK_SHARE = 0.1, 0.6

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python refuses to parse integers with thousands of digits, which are not valid code points anyway.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{1000,};?")
_NAME_ATTRIBUTES = re.compile(
    r"""\s(class|id|itemprop|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# A name such as has-sidebar describes the surrounding layout, not the element itself.
_NAME_WORDS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*|[a-z]+")
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none"""
)


class Element:
    """A DOM node. ``hash`` covers the tags and text of its subtree, and is None if there is no text.

    A matching tag or full name marks it as boilerplate (``is_furniture``). A partial match, as in ``market-share``,
    only sets ``is_suspect``. A suspect class name is hashed as ``shape``, which recurs on a host even if text changes.
    """

    __slots__ = (
        "tag",
        "parent",
        "words",
        "is_furniture",
        "is_suspect",
        "is_article",
        "parts",
        "hash",
        "shape",
    )

    def __init__(
        self,
        tag: str,
        parent: Element | None,
        attributes: str = "",
        in_listing: bool = False,
    ):
        self.tag = tag
        self.parent = parent
        self.parts = []
        self.hash = None
        self.shape = None
        self.words, self.is_suspect = set(), False
        self.is_furniture = tag in BOILERPLATE_TAGS or bool(
            attributes and _HIDDEN.search(attributes)
        )
        for attribute, names in _NAME_ATTRIBUTES.findall(attributes):
            for name in names.split():
                self.words |= (words := set(_NAME_WORDS.findall(name)))
                if (
                    words & BOILERPLATE_WORDS
                    and not in_listing
                    and tag not in ("html", "body", "main")
                ):
                    self._weigh_name(attribute, words)
        is_named_article = bool(self.words) and self.words <= ARTICLE_WORDS
        self.is_article = not self.is_furniture and (
            tag in ARTICLE_WORDS or is_named_article
        )

    def _weigh_name(self, attribute: str, words: set[str]) -> None:
        if self.tag in HEADING_TAGS and (attribute == "id" or "header" in words):
            return
        self.is_furniture |= words <= BOILERPLATE_WORDS | CONTAINER_WORDS
        self.is_suspect = True
        if attribute == "class":
            self.shape = (
                xxhash.xxh3_64_intdigest(" ".join([self.tag, *sorted(words)])) >> 1
            )

    @property
    def marks(self) -> set[str]:
        """The boilerplate markers found in this element's tag and attribute words."""
        return {self.tag} & BOILERPLATE_TAGS | self.words & BOILERPLATE_WORDS

    def looks_like(self, other: Element) -> bool:
        """Return whether two elements have the same tag and attribute words, as sections of one article do."""
        return (self.tag, self.words) == (other.tag, other.words)

    def lineage(self) -> Iterator[Element]:
        """Yield the element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """Text between block boundaries, its containing element, and whether it is mostly link text."""

    text: str
    element: Element
    is_links: bool


class Page:
    """A page's ``elements`` and ``blocks`` in document order. Inline elements are tracked only if boilerplate."""

    def __init__(self, source: str | None):
        self.elements = [Element("", None)]
        self.blocks = []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._run = []
        self._link_chars = 0
        tokens = _MARKUP.split(_OVERLONG_CHAR_REF.sub("\ufffd", source or ""))
        in_link = False
        self._run.append(html.unescape(tokens[0]))
        for closing_slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if tag:
                tag = tag.lower()
                in_link = not closing_slash if tag == "a" else in_link
                (
                    self._end(tag)
                    if closing_slash
                    else self._start(tag, attributes.lower())
                )
            current = self._open[-1]
            if text and (current.tag in BLOCK_TAGS or not current.is_furniture):
                self._run.append(html.unescape(text))
                self._link_chars += in_link * len(text)
        self._flush()
        while self._open:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
            self._end("p")
            while self._open[-1].tag in IMPLIED_END_TAGS.get(
                tag, HEADING_TAGS if tag in PARAGRAPH_TAGS else ()
            ):
                self._pop()
        elif tag == "br":
            self._run.append(" ")
        if tag not in VOID_TAGS and (tag in BLOCK_TAGS or not attributes.endswith("/")):
            element = Element(
                tag, self._open[-1], attributes, in_listing=self._open_tags["pre"] > 0
            )
            element.is_furniture |= tag not in BLOCK_TAGS and self._open_tags[tag] > 0
            if tag in BLOCK_TAGS or element.is_furniture:
                self.elements.append(element)
                self._open.append(element)
                self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def _pop(self) -> Element:
        if self._open[-1].tag in BLOCK_TAGS:
            self._flush()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.parts:
            element.hash = (
                xxhash.xxh3_64_intdigest("\0".join([element.tag, *element.parts])) >> 1
            )
            if element.parent:
                element.parent.parts.append(f"<{element.hash}")
        return element

    def _flush(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                container = next(
                    el
                    for el in reversed(self._open)
                    if el.tag in BLOCK_TAGS or not el.parent
                )
                container.parts.append(text)
                self.blocks.append(
                    Block(text, container, 2 * self._link_chars > len(text))
                )
            self._run, self._link_chars = [], 0

    def main_text(self, recurring: Collection[int], site_wide: Collection[int]) -> str:
        """Remove templates and boilerplate, and join the remaining article blocks.

        A ``recurring`` subtree is removed unless it is inside the declared article or is a sibling of page-specific
        paragraphs and a paragraph itself. A ``site_wide`` one is removed even then, unless it is most of the article.
        """
        template, site_template = (
            self._subtrees(
                [element for element in self.elements if element.hash in hashes]
            )
            for hashes in (recurring, site_wide)
        )
        boilerplate = self._furniture(template, recurring)
        blocks = [block for block in self.blocks if block.element not in boilerplate]
        content = [
            block
            for block in blocks
            if block.element not in template and not block.is_links
        ]
        if article := self._declared_article(blocks, content):
            article_elements = self._subtrees([article])
            blocks = [block for block in blocks if block.element in article_elements]
        else:
            headlines = (
                b.element
                for b in blocks
                if b.element.tag == "h1" and b.element not in site_template
            )
            blocks = self._undeclared_article(blocks, content, next(headlines, None))
        filtered = [block for block in blocks if block.element not in site_template]
        return "\n\n".join(
            block.text
            for block in (
                filtered
                if 2 * _total_text_length(filtered) >= _total_text_length(blocks)
                else blocks
            )
        )

    def _subtrees(self, roots: Collection[Element]) -> set[Element]:
        subtree_elements = set(roots)
        if subtree_elements:
            for element in self.elements:
                if element.parent in subtree_elements:
                    subtree_elements.add(element)
        return subtree_elements

    def _furniture(
        self, template: Collection[Element], recurring: Collection[int]
    ) -> set[Element]:
        """Return marked boilerplate and suspect elements that recur or are mostly links, excluding article wrappers."""
        wrappers, headlines = set(), set()
        for tag in "main", "h1":
            first = next(
                (element for element in self.elements if element.tag == tag), None
            )
            ancestors = list(first.lineage()) if first else []
            if article := next(
                (element for element in ancestors if element.is_article), None
            ):
                wrappers.update(article.lineage())
                headlines.add(first)
        marked = {
            element
            for element in self.elements
            if element.is_furniture and element not in wrappers
        }
        marked -= self._layout_boxes(marked, template)
        if candidates := [
            el for el in self.elements if el.is_suspect and not el.is_furniture
        ]:
            marked |= self._confirm(
                candidates, self._subtrees(marked), template, recurring
            )
        return self._subtrees(marked) - headlines - self._section_headings(marked)

    def _layout_boxes(
        self, marked: Collection[Element], template: Collection[Element]
    ) -> set[Element]:
        """Return wrappers around most page-specific prose: forms, and layout containers if no prose lies outside."""
        wrappers = {
            el
            for el in marked
            if el.tag == "form" or set() < el.marks <= LAYOUT_WORDS - {el.tag}
        }
        if not wrappers:
            return wrappers
        prose = self._prose(self._subtrees([el for el in marked if el not in wrappers]))
        content_chars = self._totals([b for b in prose if b.element not in template])
        wrapped = self._subtrees(wrappers)
        all_wrapped = all(
            block.element in wrapped or block.element.tag in HEADING_TAGS
            for block in prose
        )
        return {
            el
            for el in wrappers
            if 2 * content_chars[el] > content_chars[None]
            and (all_wrapped or el.tag == "form")
        }

    def _confirm(
        self,
        candidates: list[Element],
        removed: set[Element],
        template: Collection[Element],
        recurring: Collection[int],
    ) -> set[Element]:
        """Return candidates whose text or ``shape`` recurs, or that are mostly links, unless they wrap the article."""
        prose_chars = self._totals(
            [block for block in self._prose(removed) if block.element not in template]
        )
        text_chars = self._totals(self.blocks)
        link_chars = self._totals([b for b in self.blocks if b.is_links])
        article_markers = (
            el
            for el in self.elements
            if el not in removed and (el.is_article or el.tag == "h1")
        )
        marker_counts = self._add_up(Counter(article_markers))
        return {
            el
            for el in candidates
            if not marker_counts[el] and 2 * prose_chars[el] <= prose_chars[None]
            if el in template
            or el.shape in recurring
            or 2 * link_chars[el] > text_chars[el]
        }

    def _section_headings(self, marked: Collection[Element]) -> set[Element]:
        """Return the headings inside article and section headers."""
        headers = {el for el in marked if el.marks == {"header"}}
        if not headers:
            return headers
        sections = self._subtrees(
            [el for el in self.elements if el.is_article or el.tag == "section"]
        )
        header_elements = self._subtrees(headers & sections) - self._subtrees(
            set(marked) - (headers & sections)
        )
        return {el for el in header_elements if el.tag in HEADING_TAGS}

    def _prose(self, removed: Collection[Element]) -> list[Block]:
        """Return the non-link blocks outside ``removed``, restricted to paragraphs if there are any."""
        blocks = [
            block
            for block in self.blocks
            if block.element not in removed and not block.is_links
        ]
        return [
            block for block in blocks if block.element.tag in PARAGRAPH_TAGS
        ] or blocks

    def _declared_article(
        self, blocks: Sequence[Block], content: Sequence[Block]
    ) -> Element | None:
        """Return the article element (falling back to main) with the most page-specific text, ignoring teasers."""
        text_chars = self._totals(blocks)
        content_chars = self._totals(content)
        min_chars = MIN_ARTICLE_SHARE * _total_text_length(content)
        candidates = (
            el
            for el in self.elements
            if el.is_article and text_chars[el] and text_chars[el] >= min_chars
        )
        return max(
            candidates,
            key=lambda el: (el.tag == "article", content_chars[el], text_chars[el]),
            default=None,
        )

    def _undeclared_article(
        self, blocks: list[Block], content: list[Block], headline: Element | None
    ) -> list[Block]:
        """Return page-specific blocks and sibling paragraphs around the headline, or else around most of the text."""
        paragraphs = [block for block in blocks if block.element.tag in PARAGRAPH_TAGS]
        if not content and not headline:
            return paragraphs
        parents = {
            block.element.parent
            for block in content
            if block.element.tag in PARAGRAPH_TAGS
        }
        parents |= {headline.parent} if headline else set()
        candidates = {
            *content,
            *(block for block in paragraphs if block.element.parent in parents),
        }
        text_chars = self._totals(candidates)
        if headline:
            min_chars = MIN_ARTICLE_SHARE * (
                _total_text_length(candidates) - text_chars[headline]
            )
            article = next(
                el
                for el in headline.lineage()
                if text_chars[el] - text_chars[headline] >= min_chars
            )
        else:
            min_chars = MIN_BULK_SHARE * _total_text_length(candidates)
            dominant = next(
                (
                    el
                    for el in reversed(self.elements)
                    if el in parents and text_chars[el] > min_chars
                ),
                None,
            )
            article = self._common_ancestor(
                [el for el in parents if not dominant or el.looks_like(dominant)]
            )
        article_elements = self._subtrees([article])
        return [
            block
            for block in blocks
            if block in candidates and block.element in article_elements
        ]

    def _common_ancestor(self, elements: Collection[Element]) -> Element:
        subtree_counts = self._add_up(Counter(elements))
        return [
            el
            for el in self.elements
            if not el.parent or elements and subtree_counts[el] == len(elements)
        ][-1]

    def _totals(self, blocks: Collection[Block]) -> Counter:
        char_counts = Counter()
        for block in blocks:
            char_counts[block.element] += len(block.text)
        return self._add_up(char_counts)

    def _add_up(self, counts: Counter) -> Counter:
        for element in reversed(self.elements):
            if element in counts:
                counts[element.parent] += counts[element]
        return counts


def _total_text_length(blocks: Collection[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def subtree_hashes(sources: pa.Array) -> pa.ListArray:
    """Return each page's sorted, distinct hashes of subtrees with text and of suspected boilerplate class names."""
    pages = (Page(source).elements for source in sources.to_pylist())
    hashes = (
        {digest for el in elements for digest in (el.hash, el.shape)} - {None}
        for elements in pages
    )
    return pa.array(map(sorted, hashes), pa.list_(pa.int64()))


def main_texts(pages: pa.StructArray) -> pa.StringArray:
    """Extract the main text of each ``html``, using the ``recurring`` and ``site_wide`` hashes of its ``host``."""
    templates, texts = {}, []
    for i, (source, host) in enumerate(
        zip(pages.field("html").to_pylist(), pages.field("host").to_pylist())
    ):
        if host not in templates:
            templates[host] = [
                set(pages.field(name)[i].as_py()) for name in ("recurring", "site_wide")
            ]
        texts.append(Page(source).main_text(*templates[host]))
    return pa.array(texts, pa.string())
