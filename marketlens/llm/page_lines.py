"""Parse HTML into lines of text, one per block, using the standard library's HTMLParser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their role in a page, as defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote caption figcaption p pre".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_OTHER_BLOCK_TAGS = frozenset(
    "address br dd details dl dt fieldset figure hr li ol summary table tbody th tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _OTHER_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HIDING_STYLES = ("display:none", "visibility:hidden")

# Keywords in class, id and role attributes that indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog discussion foot footer gdpr login masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies reply respond search share side sidebar signup"
    " social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar", "comments-open" or "post-header" describe content, not boilerplate.
_DESCRIPTIVE_NAME = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]|[-_](?:closed|open)$|(?:article|entry|post)[-_]+header$"
)


@dataclass(eq=False)
class Element:
    """A block element. `is_furniture` flags boilerplate from its own tag and attributes only.

    `first_line` is the index of the first line in its subtree, or None if it has no text.
    """

    tag: str
    names: str
    parent: "Element | None"
    is_furniture: bool = False
    first_line: int | None = None

    def __post_init__(self) -> None:
        inherits_container = self.parent is not None and self.tag not in _CONTAINER_TAGS
        self.container = self.parent.container if inherits_container else self
        self.article = (
            self if self.tag == "article" else self.parent and self.parent.article
        )
        self.is_marked_main = self.tag in ("article", "main") or bool(
            self.parent and self.parent.is_marked_main
        )


@dataclass
class Line:
    """The text of a block. `tags` counts the start tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the lines in document order and all block elements, parents before children."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines, parser.elements


def _has_boilerplate_name(names: str, in_article: bool) -> bool:
    candidate_names = " ".join(
        name for name in names.split() if not _DESCRIPTIVE_NAME.search(name)
    )
    words = {word.lower() for word in _NAME_WORD.findall(candidate_names)}
    return not words.isdisjoint(_BOILERPLATE_WORDS) or (
        "header" in words and not in_article
    )


@dataclass
class _OpenTag:
    tag: str
    block: Element
    is_unread: bool
    is_link: bool


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("", "", None)]
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._open_counts = Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            open_tag = self._open[-1].block.tag
            if tag != "br" and (
                open_tag == "p" or (open_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS)
            ):
                self.handle_endtag(open_tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_counts[tag]:
            # A misnested inline end tag does not close blocks opened after its start tag.
            innermost = self._open[-1]
            if (
                innermost.tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and not innermost.is_unread
            ):
                if tag != "a":
                    break
                self.end_line()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            if self._open[-1].is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. HTMLParser may otherwise raise an error."""
        return self.parse_bogus_comment(start, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].block
            while element and element.first_line is None:
                element.first_line, element = len(self.lines), element.parent
            self.lines.append(
                Line(text, self._link_chars, self._tags, self._open[-1].block)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        block = parent.block
        class_names = ""
        is_boilerplate = tag in _BOILERPLATE_TAGS
        is_ignored = parent.is_unread or tag in _IGNORED_TAGS
        if attributes and tag not in ("html", "body", "main"):
            class_names = attributes.get("class", "")
            # Skip heading ids, which are usually slugs of the heading text.
            element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
            if (
                hints := f"{class_names} {element_id} {attributes.get('role', '')}".strip()
            ):
                is_boilerplate |= _has_boilerplate_name(
                    hints, block.article is not None
                )
            style = attributes.get("style", "").replace(" ", "").lower()
            is_ignored |= "hidden" in attributes or any(
                rule in style for rule in _HIDING_STYLES
            )
        if tag in _BLOCK_TAGS:
            block = Element(tag, class_names, block, is_boilerplate)
            self.elements.append(block)
        elif tag != "a" and not (self._open_counts["pre"] or self._open_counts["code"]):
            # Code is exempt because it uses classes such as "comment" for syntax highlighting.
            is_ignored |= is_boilerplate
        self._open.append(
            _OpenTag(tag, block, is_ignored, parent.is_link or "href" in attributes)
        )
        self._open_counts[tag] += 1
