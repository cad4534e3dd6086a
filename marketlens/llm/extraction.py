"""Extract the main content of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each line's ratio
is smoothed with a Gaussian kernel, and clustering sets a threshold between dense and sparse lines.
The selection then expands to the enclosing elements, so an article's short lines are also kept.
"""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName
from marketlens.llm.batches import make_arrow_udf
from marketlens.llm.page_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)

# Weight applied to text that the page structure suggests is outside the article.
_UNLIKELY_CONTENT_WEIGHT = 0.05
# Minimum fraction of the dense text in the core element, from which the selection is expanded.
_CORE_SHARE = 0.6
# Characters of paragraph text needed to distinguish an article headline from a site slogan.
_ARTICLE_CHARS = 200
# Minimum link density at which a non-prose line is treated as a menu entry.
_MENU_LINK_SHARE = 0.7
# Matches a post's author or date line: short, with no sentence-ending punctuation.
_BYLINE = re.compile(r".{0,59}[^.!?]")
# Matches a comment section heading in English, French, German or Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"(?i)(?:\d+ )?(?:reader )?(?:comments?|replies|commentaires?|kommentare?|comentarios?)[\W\d]*"
)


def extract_main_text(html: ColumnOrName, sigma: float = 1.0) -> Column:
    """Extract the article text, excluding menus, notices, ads, forms, scripts and reader comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. `sigma` is the smoothing width, in lines. Pages are never truncated, and malformed HTML
    is parsed on a best-effort basis. Null input and pages without an article give an empty string.
    """
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article(page or "", kernel) for page in pages.to_pylist()],
            pa.string(),
        )

    return make_arrow_udf(extract, "string")(F.make_valid_utf8(html))


def _extract_article(html: str, kernel: np.ndarray) -> str:
    lines, elements = parse_lines(html)
    boilerplate = _find_boilerplate(lines, elements)
    eligible = [
        line.element not in boilerplate and not _is_menu_entry(line) for line in lines
    ]
    if not any(eligible):
        return ""
    char_counts = _weighted_char_counts(lines, elements, np.array(eligible))
    ratios = np.log1p(char_counts / [max(line.tags, 1) for line in lines])
    smoothed = np.convolve(ratios, kernel / kernel.sum())[len(kernel) // 2 :][
        : len(lines)
    ]
    smoothed *= eligible
    dense_lines = np.flatnonzero(smoothed >= _compute_density_threshold(smoothed))
    prose_start = next(
        (i for i in dense_lines if lines[i].element.tag == "p"), len(lines)
    )
    threads = _find_thread_elements(lines, elements, prose_start)
    weights = np.where(
        [line.element in threads for line in lines],
        _UNLIKELY_CONTENT_WEIGHT * char_counts,
        char_counts,
    )
    dense_lines = {int(idx): weights[idx] for idx in dense_lines}
    article_lines = _select_article_lines(
        lines, elements, dense_lines, threads | boilerplate
    )
    return " ".join(lines[idx].text for idx in article_lines if eligible[idx])


def _find_boilerplate(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Return boilerplate elements and their descendants, except article wrappers and headlines."""
    comments = _find_comment_sections(lines, elements)
    wrappers = _find_articles_with_headline(elements) or _find_content_wrappers(
        lines, elements
    )
    for element in reversed(elements):
        if element in wrappers or element.tag == "main":
            wrappers.add(element.parent)
    boilerplate = set()
    for element in elements:
        parent = element.parent
        if (
            element.tag in HEADING_TAGS
            and element.is_marked_main
            and parent.tag == "header"
        ):
            parent = parent.parent
        is_boilerplate = (
            element.is_furniture or element in comments or parent in boilerplate
        )
        if is_boilerplate and element not in wrappers:
            boilerplate.add(element)
    return boilerplate


def _find_articles_with_headline(elements: list[Element]) -> set[Element]:
    return {
        element.article
        for element in elements
        if element.tag == "h1" and element.article
    }


def _find_content_wrappers(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Return forms and containers (e.g. "content-sidebar") that wrap a headline and its paragraphs.

    The result is empty if the page has a headline, or more paragraph text, outside all boilerplate.
    """
    prose_chars = Counter()
    for line in lines:
        if line.element.tag == "p":
            prose_chars[line.element] += len(line.text) - line.link_chars
    with_headline = {element for element in elements if element.tag == "h1"}
    for element in reversed(elements[1:]):
        if not element.is_furniture:
            prose_chars[element.parent] += prose_chars[element]
            if element in with_headline:
                with_headline.add(element.parent)
    if elements[0] in with_headline:
        return set()
    threshold = max(prose_chars[elements[0]], _ARTICLE_CHARS)
    return {
        e
        for e in with_headline
        if e.tag in ("div", "form", "section") and prose_chars[e] > threshold
    }


def _find_comment_sections(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Find comment sections by heading, or as articles nested in the main one (HTML convention)."""
    main_articles = _find_articles_with_headline(elements)
    sections = {
        e for e in elements if e.tag == "article" and e.parent.article in main_articles
    }
    for idx, line in enumerate(lines[1:], 1):
        tag = line.element.tag
        container = line.element.container
        is_section_heading = (
            tag in HEADING_TAGS and tag != "h1" and container.first_line == idx
        )
        if is_section_heading and _COMMENTS_HEADING.fullmatch(line.text):
            sections.add(container)
    return sections


def _find_thread_elements(
    lines: list[Line], elements: list[Element], prose_start: int
) -> set[Element]:
    """Return elements in thread posts: similar siblings after `prose_start` opening with bylines."""
    siblings = defaultdict(list)
    for parent in {e.parent for e in elements[1:] if e.first_line is not None}:
        siblings[parent.parent, parent.tag, parent.names].append(parent)
    threads = (
        group
        for group in siblings.values()
        if len(group) > 1
        and all(e.first_line > prose_start and _is_post(e, lines) for e in group)
    )
    return _with_descendants({post for thread in threads for post in thread}, elements)


def _is_post(element: Element, lines: list[Line]) -> bool:
    first_line = lines[element.first_line]
    owns_line = element in (first_line.element, first_line.element.parent)
    return (
        owns_line
        and first_line.element.tag not in PROSE_TAGS
        and bool(_BYLINE.fullmatch(first_line.text))
    )


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _is_menu_entry(line: Line) -> bool:
    return (
        line.element.tag not in PROSE_TAGS
        and line.link_chars >= _MENU_LINK_SHARE * len(line.text)
    )


def _weighted_char_counts(
    lines: list[Line], elements: list[Element], eligible: np.ndarray
) -> np.ndarray:
    """Count non-link characters per line, down-weighted for each signal favouring other lines."""
    char_counts = eligible * np.array(
        [max(len(line.text) - line.link_chars, 1.0) for line in lines]
    )
    main_articles = _find_articles_with_headline(elements)
    secondary_articles = {
        e
        for e in elements
        if e.tag == "article" and main_articles and e not in main_articles
    }
    signals = [
        [line.element.is_marked_main for line in lines],
        [line.element.article not in secondary_articles for line in lines],
    ]
    for content_mask in eligible & signals:
        if content_mask.any():
            char_counts = np.where(
                content_mask, char_counts, _UNLIKELY_CONTENT_WEIGHT * char_counts
            )
    return char_counts


def _compute_density_threshold(values: np.ndarray) -> float:
    """Return the threshold between two clusters, with the sparse centroid fixed at zero."""
    threshold = values.max() / 2
    while (new_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = new_threshold
    return threshold


def _select_article_lines(
    lines: list[Line],
    elements: list[Element],
    dense_lines: dict[int, float],
    non_content: set[Element],
) -> list[int]:
    """Return the indices of the article's lines, given the weight of each dense line.

    The article consists of the core element, every other non-excluded container of dense text
    regardless of its weight, their headline, and the lines in between.
    """
    weights = Counter()
    for idx, weight in dense_lines.items():
        weights[lines[idx].element.container] += weight
    for element in reversed(elements[1:]):
        weights[element.parent] += weights[element]
    core = _find_core_element(elements, weights)
    excluded = (
        non_content | _find_peripheral_elements(elements, core)
    ) - _with_descendants({core}, elements)
    candidates = [idx for idx in dense_lines if lines[idx].element not in excluded]
    body_lines = _find_body_lines(lines, candidates)
    anchors = (
        [*_find_headline(lines, body_lines[0], excluded), *body_lines]
        if body_lines
        else []
    )

    containers = {
        core,
        *(lines[i].element.article or lines[i].element.container for i in body_lines),
    }
    root = _common_ancestor(
        {core, *(lines[i].element.container for i in anchors)}, elements
    )
    region = _with_descendants(
        containers if root.tag in ("", "html", "body") else {root}, elements
    )
    included = {lines[idx].element.container for idx in candidates} & region
    included |= _with_descendants(
        {container for container in containers if container.article}, elements
    )
    indices = anchors + [
        i for i, line in enumerate(lines) if line.element.container in included
    ]
    article_lines = {
        i
        for i in range(min(indices), max(indices) + 1)
        if lines[i].element not in excluded
    }
    for idx in reversed(range(max(indices))):
        if (
            idx + 1 in article_lines
            and not root.article
            and _is_intro_block(lines[idx].element, region)
        ):
            article_lines.add(idx)
    return sorted(article_lines)


def _find_peripheral_elements(elements: list[Element], core: Element) -> set[Element]:
    """Return elements outside the marked main content or in teasers next to the main article."""
    articles = {element for element in elements if element.tag == "article"}
    main_articles = _find_articles_with_headline(elements)
    is_listing = len(articles) > 1 and not core.article
    teasers = articles - main_articles if main_articles or is_listing else set()
    outside_main = {e for e in elements if core.is_marked_main and not e.is_marked_main}
    return outside_main | {
        element for element in elements if element.article in teasers
    }


def _find_body_lines(lines: list[Line], dense_lines: list[int]) -> list[int]:
    """Return the dense lines that qualify their container as article content, wherever it is.

    Headings do not qualify. Neither does short text directly inside a container, which is typical
    of unlabelled notices, unless it looks like a sentence and the page has no paragraphs. Both are
    kept only if the surrounding text is.
    """
    candidates = {
        i: lines[i].element
        for i in dense_lines
        if lines[i].element.tag not in HEADING_TAGS
    }
    direct_chars = Counter()
    for idx, element in candidates.items():
        if element is element.container:
            direct_chars[element] += len(lines[idx].text)
    notices = {
        i
        for i, element in candidates.items()
        if 0 < direct_chars[element] < _ARTICLE_CHARS
    }
    if all(element in direct_chars for element in candidates.values()):
        notices = {idx for idx in notices if _BYLINE.fullmatch(lines[idx].text)}
    return [idx for idx in candidates if idx not in notices]


def _find_headline(
    lines: list[Line], body_start: int, excluded: set[Element]
) -> list[int]:
    """Return `[index]` for the last heading before the body if it is an `h1`, otherwise `[]`."""
    blocks = enumerate(line.element for line in lines[:body_start])
    headings = [idx for idx, e in blocks if e.tag in HEADING_TAGS and e not in excluded]
    return [idx for idx in headings[-1:] if lines[idx].element.tag == "h1"]


def _common_ancestor(targets: set[Element], elements: list[Element]) -> Element:
    subtree_counts = Counter(targets)
    for element in reversed(elements[1:]):
        if subtree_counts[element] == len(targets):
            return element
        subtree_counts[element.parent] += subtree_counts[element]
    return elements[0]


def _is_intro_block(element: Element, region: set[Element]) -> bool:
    """Return whether a block before the dense text is a heading or part of the region's header."""
    return element.tag in HEADING_TAGS or (
        element in region and element.container.tag == "header"
    )


def _find_core_element(elements: list[Element], weights: Counter) -> Element:
    """Find the innermost element that contains most of the dense text.

    The result expands to the enclosing article, or to the parent if the text is split across
    similar siblings.
    """
    min_weight = _CORE_SHARE * weights[elements[0]]
    core = next(
        element for element in reversed(elements) if weights[element] >= min_weight
    )
    if core.article:
        return core.article
    sibling_key = core.parent, core.tag, core.names
    siblings = [
        e for e in elements if (e.parent, e.tag, e.names) == sibling_key and weights[e]
    ]
    return (
        core.parent
        if len(siblings) > 1 and (core.names or core.tag == "section")
        else core
    )
