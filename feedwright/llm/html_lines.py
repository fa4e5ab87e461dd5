"""Extract one line of text per HTML block and classify it by the surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line kinds inferred from markup: unclassified, article prose or boilerplate.
PLAIN, PROSE, FURNITURE = range(3)

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "button iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_CONTAINER_TAGS = set("""
    address article body center details div dl fieldset figure form header hr html main ol section
    summary table tr ul
    """.split())
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS
# Maps a start tag to the tags it implicitly closes when they are at the top of the stack.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = set("""
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    """.split())
# Generic, non-topical words that accompany boilerplate keywords, as in "related-posts".
_LAYOUT_NAMES = set("""
    area articles bar block box buttons container content form links list posts reader section
    stories thread title user widget wrap wrapper
    """.split())
# Modifiers such as "has-sidebar" and "comments-open" describe nearby content, not the element.
_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|tag|category)[-_]\S*"
    r"|\S*[-_](?:open|closed|enabled|disabled|free)(?!\S))"
)
# Require at least two letters per segment to exclude most generated names, such as "kAdXqZ".
_CAMEL_CASE_PATTERN = re.compile(
    r"(?<![A-Za-z])[A-Za-z][a-z]+(?:[A-Z][a-z]+)+(?![A-Za-z])"
)
_WORD_PATTERN = re.compile(r"[a-z]+")
_TRUNCATED_TAG_PATTERN = re.compile(r"<(?:[/!?]?[A-Za-z][^<>]*|[/!]-?)?\Z")


class Line(NamedTuple):
    text: str
    kind: int


def page_lines(html: str | None) -> list[Line]:
    """Return each block's visible text in document order, decoded and with whitespace collapsed.

    Unclosed elements are closed with their parents, and a truncated tag or comment is dropped.
    """
    html = html or ""
    if (comment_start := html.rfind("<!--")) >= 0 and ">" not in html[comment_start:]:
        html = html[:comment_start]
    if truncated_tag := _TRUNCATED_TAG_PATTERN.match(html, max(html.rfind("<"), 0)):
        html = html[: truncated_tag.start()]
    parser = _LineParser()
    # HTMLParser fails on unknown marked sections, whereas browsers skip them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser.lines


class _Element(NamedTuple):
    tag: str = ""
    unseen: bool = False
    code: bool = False
    furniture: bool = False
    form: bool = False
    header: bool = False
    article: bool = False
    prose: bool = False
    heading: bool = False

    @property
    def kind(self) -> int:
        if (
            self.furniture
            or self.form
            or self.header
            and not (self.article and self.heading)
        ):
            return FURNITURE
        return PROSE if self.article and self.prose else PLAIN


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.handle_endtag("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1].tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(_child(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_line()
            return
        while True:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS and not element.unseen:
                self.end_line()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)

    def end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.lines.append(Line(text, self._open[-1].kind))
        self._pieces.clear()


def _child(parent: _Element, tag: str, attributes: dict[str, str | None]) -> _Element:
    """Build a child element from its parent's flags and its own tag and attributes."""
    # Inside code blocks, names such as "comment" are only used for syntax highlighting.
    is_boilerplate = (
        bool(attributes)
        and not parent.code
        and _has_boilerplate_name(parent, tag, attributes)
    )
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = (
        parent.unseen
        or tag in _IGNORED_TAGS
        or "hidden" in attributes
        or "display:none" in style
    )
    is_code = parent.code or tag in ("code", "pre")
    if tag not in _BLOCK_TAGS:
        return _Element(tag, is_hidden or is_boilerplate, is_code, *parent[3:])
    # Treat the main element as content, even inside boilerplate wrappers or unclosed elements.
    is_main = "main" in (tag, attributes.get("role"))
    is_article = is_main or "article" in (tag, attributes.get("role"))
    is_header = (
        tag == "header"
        or "header" in _join_attribute_values(attributes, "class", "id").lower().split()
    )
    return _Element(
        tag,
        is_hidden,
        is_code,
        furniture=parent.furniture
        and not is_main
        or is_boilerplate
        or tag in _BOILERPLATE_TAGS,
        # Some frameworks wrap the whole page, article included, in one form.
        form=tag == "form" or parent.form and not is_article,
        header=parent.header and not is_main or is_header,
        article=parent.article or is_article,
        prose=parent.prose or tag in _PROSE_TAGS,
        heading=parent.heading or tag in _HEADING_TAGS,
    )


def _has_boilerplate_name(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> bool:
    """Return whether an element's class, role or id marks it as boilerplate.

    Inside an article, a heading or section id is usually a title slug, such as "social-history".
    Such an id counts only if it consists entirely of boilerplate and layout keywords.
    """
    if tag in ("html", "body", "main") or attributes.get("role") == "main":
        return False
    id_words = _words(_join_attribute_values(attributes, "id"))
    may_be_slug = parent.article and (tag == "section" or tag in _HEADING_TAGS)
    if may_be_slug and id_words - _BOILERPLATE_NAMES - _LAYOUT_NAMES:
        id_words = set()
    return not _BOILERPLATE_NAMES.isdisjoint(
        id_words | _words(_join_attribute_values(attributes, "class", "role"))
    )


def _join_attribute_values(attributes: dict[str, str | None], *keys: str) -> str:
    return " ".join(filter(None, map(attributes.get, keys)))


def _words(names: str) -> set[str]:
    """Tokenize ``names`` into lowercase words, ignoring modifiers such as "has-sidebar"."""
    if not names:
        return set()
    if not names.islower():
        names = _CAMEL_CASE_PATTERN.sub(
            lambda match: re.sub(r"\B(?=[A-Z])", "-", match[0]), names
        ).lower()
    return set(_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names)))
