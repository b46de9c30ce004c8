"""Parse HTML, including malformed markup, into a flat list of text blocks in linear time."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*"""
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    r"(?:[^<>]*/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes like "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
_MODIFIER_CLASS_RE = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_RE = re.compile(r"&#0*(\d{1,8})\d*")

# Element names from the HTML standard.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = set("blockquote dd dt figcaption li p pre td th".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | set(
        "address article aside body caption center details dialog div dl fieldset figure footer form"
        " header hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr"
        " ul".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords commonly found in class, id and role attributes.
_COMMENT_AND_RELATED_NAMES = set(
    "comment comments disqus recommended related replies reply".split()
)
_BOILERPLATE_NAMES = _COMMENT_AND_RELATED_NAMES | set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header"
    " login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo search share sharing side sidebar signup social sponsor sponsored subscribe toolbar"
    " widget".split()
)
_ARTICLE_NAMES = set("article content entry main post story".split())


class TextBlock(NamedTuple):
    """Text between block-level tags, with the fraction of it inside each kind of markup.

    ``furniture`` is the fraction inside boilerplate elements such as navigation, ads and footers.
    """

    text: str
    words: int
    link_density: float
    heading: float
    prose: float
    article: float
    furniture: float


class _ElementContext(NamedTuple):
    """Flags that text inherits from its enclosing elements."""

    link: bool = False
    heading: bool = False
    prose: bool = False
    article: bool = False
    furniture: bool = False
    # Comments and teasers count as boilerplate even when they are marked up as articles.
    foreign: bool = False
    hidden: bool = False


@lru_cache(maxsize=4096)
def _derive_child_context(
    outer: _ElementContext, tag: str, names: str, is_hidden: bool
) -> _ElementContext:
    """Derive an element's context from its parent's. ``names`` holds its class, id and role."""
    names = "" if tag in ("html", "body", "main") else _MODIFIER_CLASS_RE.sub("", names)
    keywords = {part.lower() for part in _NAME_PART_RE.findall(names)}
    is_article = tag in ("article", "main") or bool(keywords & _ARTICLE_NAMES)
    boilerplate_markers = keywords & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    if outer.article:
        boilerplate_markers.discard("header")
    resets_boilerplate = tag == "main" or (tag == "article" and not outer.foreign)
    is_block = tag in _BLOCK_TAGS
    return _ElementContext(
        link=outer.link or tag == "a",
        heading=tag in _HEADING_TAGS if is_block else outer.heading,
        prose=tag in _PROSE_TAGS if is_block else outer.prose,
        article=outer.article or is_article,
        furniture=bool(boilerplate_markers)
        or (outer.furniture and not resets_boilerplate),
        foreign=outer.foreign
        or bool(
            boilerplate_markers
            & (_COMMENT_AND_RELATED_NAMES | {"aside", "footer", "sidebar"})
        ),
        hidden=outer.hidden or is_hidden or tag in _NON_TEXT_TAGS,
    )


class _PageParser:
    """Single-pass parser that tracks a page's open elements and the current text block."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._parts: list[tuple[str, _ElementContext]] = []
        # Stack of open elements as (tag, innermost block-level tag, context).
        self._open: list[tuple[str, str, _ElementContext]] = [
            ("", "", _ElementContext())
        ]
        self._open_counts: Counter[str] = Counter()
        self._follows_break = False

    def add_text(self, text: str) -> None:
        context = self._open[-1][2]
        if text and not context.hidden:
            self._parts.append(
                (unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)), context)
            )
            self._follows_break &= text.isspace()

    def start(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self.end("a")
        elif tag in _BLOCK_TAGS:
            self.finish_block()
            while (
                block_tag := self._open[-1][1]
            ) == "p" or block_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.end(block_tag)
        attributes = {
            name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attribute_text)
        }
        is_self_closing = tag in _VOID_TAGS or attribute_text[-2:] in (
            "/",
            " /",
            '"/',
            "'/",
        )
        if is_self_closing or (tag == "a" and "href" not in attributes):
            return
        _, block_tag, outer = self._open[-1]
        name_attributes = (
            ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
        )
        names = " ".join(attributes.get(name, "") for name in name_attributes)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
            attributes.get("style", "")
        )
        context = _derive_child_context(
            outer, tag, "" if block_tag == "pre" else names, bool(is_hidden)
        )
        self._open.append((tag, tag if tag in _BLOCK_TAGS else block_tag, context))
        self._open_counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.finish_block()
        open_count = self._open_counts[tag]
        while open_count and self._open_counts[tag] == open_count:
            self._open_counts[self._open.pop()[0]] -= 1

    def finish_block(self) -> None:
        parts, self._parts = self._parts, []
        words = "".join([text for text, _ in parts]).split()
        if words:
            sizes = [(len(text.strip()), context) for text, context in parts]
            total = sum(size for size, _ in sizes)
            fractions = [
                sum([size for size, context in sizes if context[flag_idx]]) / total
                for flag_idx in range(5)
            ]
            self.blocks.append(TextBlock(" ".join(words), len(words), *fractions))

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._follows_break:
            self.finish_block()
        self.add_text(" ")
        self._follows_break = True


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    parser, offset = _PageParser(), 0
    for markup in _MARKUP_RE.finditer(html):
        parser.add_text(html[offset : markup.start()])
        offset = markup.end()
        if markup["closing"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[offset:])
    parser.finish_block()
    return parser.blocks
