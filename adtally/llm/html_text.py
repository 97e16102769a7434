"""Extract the main content of a web page using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Prose has many characters per tag, while boilerplate has few. The per-line ratios are smoothed and split into two
clusters, and the upper cluster locates the article. The element containing most of those lines is the content
region. Selecting the whole element preserves its headings and short paragraphs, which a threshold alone could not
distinguish from a menu. The region is then expanded along the document outline to its sibling sections and title.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.llm.html_furniture import (
    detect_boilerplate,
    detect_comment_threads,
    detect_link_lists,
)
from adtally.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Element,
    Line,
    HtmlLineParser,
)
from adtally.llm.html_names import is_closing_heading
from adtally.llm.runtime import (
    Columns,
    make_text_udf,
    sanitized_text,
    with_struct_fields,
)

SMOOTHING_SIGMA = 1.0
# Score multiplier for a dense line, and for a container that is an article or contains an ``h1``.
EVIDENCE = 4

_GAUSSIAN_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING_SIGMA) ** 2)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text``, the article extracted from the ``html`` column, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines. Pages are parsed in full regardless of size, nesting depth or malformed markup. A null page, or
    one without an article, yields an empty string. Rows are processed independently, so other columns may contain
    nulls or duplicates, and there is no shuffle.
    """

    def extract(html_batch: pa.Array) -> Columns:
        texts = [extract_article_text(html) for html in html_batch.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    extract_udf = make_text_udf(
        pages.sparkSession, extract, "text string, n_chars long"
    )
    return with_struct_fields(pages, extract_udf(sanitized_text("html")))


def extract_article_text(html: str) -> str:
    parser = HtmlLineParser()
    parser.feed(html)
    parser.close()
    lines = parser.lines
    is_link_list = detect_link_lists(lines)
    is_boilerplate = detect_boilerplate(lines)
    is_candidate = ~(
        is_link_list
        | is_boilerplate
        | detect_comment_threads(lines, parser.groups, is_link_list)
    )
    if not is_candidate.any():
        return ""
    ratios = is_candidate * np.array(
        [(len(line.text) - line.link_chars) / max(line.tags, 1) for line in lines]
    )
    smoothed = is_candidate * gaussian_smooth(ratios)
    is_dense = is_candidate & (smoothed >= two_means_threshold(smoothed))
    region = _find_content_region(
        lines, parser.groups, is_dense, is_candidate, is_link_list & ~is_boilerplate
    )
    return "\n".join(
        lines[i].text
        for i in _trim_closing_sections(lines, region, is_candidate)
        if is_candidate[i]
    )


def gaussian_smooth(ratios: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average of the ratios."""
    radius = len(_GAUSSIAN_KERNEL) // 2
    return np.convolve(ratios, _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum())[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the two-way split that minimizes within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def _find_content_region(
    lines: list[Line],
    groups: list[Element],
    is_dense: np.ndarray,
    is_candidate: np.ndarray,
    is_menu: np.ndarray,
) -> range:
    """Return the line range of the highest-scoring container and its similar siblings, extended up to the title."""
    scores = Counter()
    containers = {}
    titled_containers = set()
    dense_containers = set()
    for i in np.flatnonzero(is_candidate):
        line = lines[i]
        container = _find_container(line.block, containers)
        scores[container] += len(line.text) * (EVIDENCE if is_dense[i] else 1)
        if is_dense[i]:
            dense_containers.add(container)
        if line.block.tag == "h1":
            titled_containers.add(container)
    cum_menu_lines = np.append(0, np.cumsum(is_menu))

    def menu_ratio(node: Element) -> float:
        return (cum_menu_lines[node.end_line] - cum_menu_lines[node.first_line]) / (
            node.end_line - node.first_line
        )

    def weighted_score(node: Element) -> float:
        return (
            scores[node]
            * (1 - menu_ratio(node))
            * EVIDENCE ** ((node.article is node) + (node in titled_containers))
        )

    best = _find_outermost_section(lines, max(scores, key=weighted_score), is_candidate)

    def is_continuation(node: Element) -> bool:
        """Check if a sibling continues the content. Without a class, it must be a section, or unnamed and dense."""
        if node is best or node.classes:
            return True
        is_similar = node.tag == "section" or (
            node in dense_containers and not node.is_named and not best.is_named
        )
        return is_similar and not menu_ratio(node)

    nodes = [
        node
        for node in (*scores, *groups)
        if node.kind == best.kind and is_continuation(node)
    ]
    if best.parent and best.parent.tag == "main" and best.article is None:
        nodes = [best.parent]
    region = range(
        min(node.first_line for node in nodes), max(node.end_line for node in nodes)
    )
    if best.article or any(
        is_candidate[i] and lines[i].block.tag == "h1" for i in region
    ):
        return region
    return _extend_to_title(lines, region, is_candidate, containers)


def _find_outermost_section(
    lines: list[Line], node: Element, is_candidate: np.ndarray
) -> Element:
    """Walk up the document outline while the enclosing element starts with a higher-ranked heading.

    An ``h1`` only counts at the start of a ``section``, because elsewhere it may be the site name.
    """
    ancestor = node
    while (
        node.article is None
        and lines[node.first_line].block.tag in HEADING_TAGS
        and ancestor.parent
    ):
        ancestor = ancestor.parent.block
        if ancestor.first_line == node.first_line:
            continue
        rank, outer_rank = (
            lines[element.first_line].block.tag for element in (node, ancestor)
        )
        is_section = ancestor.tag == "section" or (
            outer_rank != "h1" and ancestor.tag not in ("html", "body")
        )
        if not (
            is_section
            and is_candidate[ancestor.first_line]
            and outer_rank in HEADING_TAGS
            and outer_rank < rank
        ):
            break
        node = ancestor
    return node


def _extend_to_title(
    lines: list[Line],
    region: range,
    is_candidate: np.ndarray,
    containers: dict[Element, Element],
) -> range:
    """Extend a region to the enclosing article starting at its title, or else to the headings directly above it.

    A region that starts with its own heading is not extended past a menu, since the site name would be above it.
    """
    has_heading = lines[region.start].block.tag in HEADING_TAGS
    start, only_headings = region.start, True
    for i in reversed(range(region.start)):
        line = lines[i]
        if not is_candidate[i]:
            if (
                has_heading
                and line.link_chars
                and (not line.block.furniture or line.block.furniture.tag == "nav")
            ):
                break
            continue
        only_headings &= line.block.tag in HEADING_TAGS
        start = i if only_headings else start
        if line.block.tag == "h1":
            title_container = containers[line.block]
            if (
                title_container.tag in ("html", "body")
                or title_container.end_line < region.stop
            ):
                break
            trailing_blocks = (
                (j, lines[j].block)
                for j in range(region.stop, title_container.end_line)
            )
            ends = [
                j + 1
                for j, block in trailing_blocks
                if block.tag in PROSE_TAGS and block.parent is title_container
            ]
            return range(i, max(ends, default=region.stop))
    return range(start, region.stop)


def _trim_closing_sections(
    lines: list[Line], region: range, is_candidate: np.ndarray
) -> range:
    """Drop trailing sections whose headings introduce comments or links, or that contain only boilerplate."""
    end, has_text = region.stop, False
    for i in reversed([i for i in region if is_candidate[i]][1:]):
        line = lines[i]
        if line.block.tag not in HEADING_TAGS:
            has_text = True
        elif line.block.tag != "h1" and (
            is_closing_heading(line.text) or (not has_text and i + 1 < end)
        ):
            end, has_text = i, False
        else:
            break
    return range(region.start, end)


def _find_container(block: Element, memo: dict[Element, Element]) -> Element:
    """Return a block's enclosing article, or else the closest element that groups blocks and is not prose markup."""
    visited = []
    while block not in memo:
        is_single_line = block.end_line - block.first_line <= 1
        is_prose = block.tag in PROSE_TAGS or (
            block.tag in TABLE_TAGS and block.tag != "td"
        )
        if (
            block.article
            or not block.parent
            or not (is_prose or (is_single_line and not block.is_named))
        ):
            memo[block] = block.article or block
        else:
            visited.append(block)
            block = block.parent.block
    memo.update(dict.fromkeys(visited, memo[block]))
    return memo[block]
