"""Parse HTML into text blocks and classify each block by its surrounding markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by rendering behavior.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_ROOT_TAGS = frozenset(("html", "body"))
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Names that identify the article or its container. These must match in full.
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story)[-_]*(body|content|text)|article|story"
)
_MAIN_NAME = re.compile(r"main|content|main[-_]*content")
# Modifier names such as has-sidebar or tag-cookies, which don't identify the element's role.
_MODIFIER = re.compile(r"(^|[-_])(has|with|no|category|tag)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(comments|replies|responses|kommentare|commentaires|comentarios)( ?\(\d+\))?:?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)
# Truncate character references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# An element with the title and this fraction of the text is a page wrapper, even if it is a form or named as boilerplate.
_WRAPPER_SHARE = 0.8
_WRAPPER_TAGS = frozenset("article div form section table td".split())


class Region(IntEnum):
    """Page regions, ordered from least to most likely to be article content. ``FURNITURE`` is boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A text block and its position in the DOM.

    ``parent`` and ``article`` are the IDs of the block element's parent and enclosing ``<article>``, or 0 if there
    is none below the page root. ``shared_depth`` is the number of ancestors shared with the previous block.
    """

    text: str
    link_density: float
    region: Region
    tag: str
    parent: int
    article: int
    shared_depth: int


class _Element(NamedTuple):
    """An open element and the state its children inherit."""

    tag: str = ""
    region: Region = Region.UNMARKED
    block_tag: str = ""
    number: int = 0
    parent: int = 0
    linked: bool = False
    unread: bool = False
    in_article_header: bool = False
    article: int = 0
    characters_before: int = 0


def split_blocks(html: str) -> list[Block]:
    """Extract visible, non-boilerplate text blocks, decoding character references and collapsing whitespace."""
    markup = _DECIMAL_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff"))
    parser = _BlockParser()
    blocks = parser.read(markup)
    wrapper_ids = parser.wrappers()
    if wrapper_ids and not any(block.tag == "h1" for block in blocks):
        return _BlockParser(wrapper_ids).read(markup)
    return blocks


class _BlockParser(HTMLParser):
    def __init__(self, wrapper_ids: frozenset[int] = frozenset()):
        super().__init__()
        self._blocks: list[Block] = []
        self._wrappers = wrapper_ids
        self._titled_furniture = {}
        self._characters, self._last_title = 0, 0
        self._open = [_Element()]
        self._open_tags = Counter()
        self._elements = 0
        self._shared_depth = 0
        self._begin_block()

    def read(self, markup: str) -> list[Block]:
        self.feed(markup)
        self.close()
        self._end_block()
        while len(self._open) > 1:
            self._leave(self._open[-1].tag)
        return self._blocks

    def wrappers(self) -> frozenset[int]:
        """Return the IDs of elements classified as boilerplate that contain a title and most of the page text."""
        min_chars = _WRAPPER_SHARE * self._characters
        return frozenset(
            element_id
            for element_id, n_chars in self._titled_furniture.items()
            if n_chars >= min_chars
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].tag not in _SKIPPED_TAGS:
                self._leave("p")
            while self._open[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave(self._open[-1].block_tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._parts.append(data)
            if data.strip():
                self._after_break = False
                self._characters += len(data)
                self._region = max(self._region, element.region)
            if element.linked:
                self._linked_parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        is_skipped = (
            parent.unread
            or tag in _SKIPPED_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        if tag in _BLOCK_TAGS:
            self._elements += 1
            if tag == "h1":
                self._last_title = self._elements
            # Within an article header, only the title counts as article content.
            is_title = parent.in_article_header and tag in HEADING_TAGS
            region = (
                Region.ARTICLE if is_title else _region(tag, attributes, parent.region)
            )
            if self._elements in self._wrappers:
                region = (
                    Region.ARTICLE if tag == "article" else max(region, parent.region)
                )
            in_header = parent.in_article_header or (
                tag == "header" and parent.region is Region.ARTICLE
            )
            if tag == "article" and self._open_tags["article"]:
                region, in_header = Region.FURNITURE, False
            article_id = self._elements if tag == "article" else parent.article
            element_id = 0 if tag in _ROOT_TAGS else self._elements
            element = _Element(
                tag,
                region,
                tag,
                element_id,
                parent.number,
                in_link,
                is_skipped,
                in_header,
                article_id,
                self._characters,
            )
        else:
            # In headings and code blocks, classes such as header or comment are only styling or syntax highlighting.
            is_styled = (
                parent.block_tag in HEADING_TAGS
                or self._open_tags["pre"]
                or self._open_tags["code"]
            )
            region = (
                Region.FURNITURE
                if not is_styled and _is_inline_boilerplate(tag, attributes)
                else parent.region
            )
            element = parent._replace(
                tag=tag, region=region, linked=in_link, unread=is_skipped
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                self._end_block()
            if (
                element.region is Region.FURNITURE
                and element.tag in _WRAPPER_TAGS
                and element.number < self._last_title
            ):
                self._titled_furniture[element.number] = (
                    self._characters - element.characters_before
                )
            self._open_tags[self._open.pop().tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._open))

    def _begin_block(self) -> None:
        """Start a new block, which counts as boilerplate only if all of its text is boilerplate."""
        self._parts, self._linked_parts, self._after_break, self._region = (
            [],
            [],
            False,
            Region.FURNITURE,
        )

    def _end_block(self) -> None:
        element = self._open[-1]
        if not self._parts:
            return
        text, link_text = (
            " ".join("".join(parts).split())
            for parts in (self._parts, self._linked_parts)
        )
        if element.block_tag in HEADING_TAGS - {"h1"} and _COMMENTS_HEADING.fullmatch(
            text
        ):
            self._give_up(element.parent)
        elif self._region is not Region.FURNITURE:
            metadata = (
                self._region,
                element.block_tag,
                element.parent,
                element.article,
                self._shared_depth,
            )
            self._blocks.append(Block(text, len(link_text) / len(text), *metadata))
            self._shared_depth = len(self._open)
        self._begin_block()

    def _give_up(self, element_id: int) -> None:
        """Mark the remaining content of the given open element as boilerplate."""
        depth = len(self._open)
        while depth and self._open[depth - 1].number >= element_id:
            depth -= 1
            self._open[depth] = self._open[depth]._replace(region=Region.FURNITURE)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _is_inline_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Check whether the class or custom element name (e.g. cookie-banner) indicates boilerplate."""
    names = attributes.get("class", "") + (f" {tag}" if "-" in tag else "")
    return (
        bool(names)
        and _region("span", {"class": names}, Region.UNMARKED) is Region.FURNITURE
    )


def _region(tag: str, attributes: dict[str, str], parent_region: Region) -> Region:
    # A page has only one main element, so trust it even inside a form or a misnamed wrapper.
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_region, Region.MAIN)
    if parent_region is Region.FURNITURE or tag in _BOILERPLATE_TAGS:
        return Region.FURNITURE
    region = Region.ARTICLE if tag == "article" else parent_region
    if not attributes or tag in _ROOT_TAGS:
        return region
    # Ignore heading IDs, which just repeat the heading text.
    name_attributes = (
        ("class",) if tag in HEADING_TAGS else ("class", "id", "role", "itemprop")
    )
    for name in " ".join(
        attributes.get(attribute, "") for attribute in name_attributes
    ).split():
        if _MODIFIER.search(name):
            continue
        if not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, _NAME_WORD.findall(name))):
            return Region.FURNITURE
        if _ARTICLE_NAME.fullmatch(name.lower()):
            region = Region.ARTICLE
        elif _MAIN_NAME.fullmatch(name.lower()):
            region = max(region, Region.MAIN)
    return region
