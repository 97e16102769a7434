"""Detect boilerplate lines that are excluded from a page's article regardless of their text length."""

from collections import defaultdict
from itertools import accumulate

import numpy as np

from adtally.llm.html_lines import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Element,
    Line,
)

MAX_LINK_DENSITY = 0.5
MAX_SIGNATURE_CHARS = 60

_SENTENCE_ENDS = (".", "!", "?", "…", "。")
_POST_TAGS = ("article", "div", "li", "section")


def detect_link_lists(lines: list[Line]) -> np.ndarray:
    """Return a mask of lines with high link density, exempting a single link or a sentence surrounded by prose."""
    excess_link_chars = [
        line.link_chars - MAX_LINK_DENSITY * len(line.text) for line in lines
    ]
    cum_excess = [0, *accumulate(excess_link_chars)]

    def is_prose(line: Line) -> bool:
        block = line.block
        if line.links > 1 and not line.text.endswith(_SENTENCE_ENDS):
            return False
        if block.article and (block.tag == "p" or block.tag in HEADING_TAGS):
            return True
        if block.tag not in PROSE_TAGS and not (
            block.article and block.tag in TABLE_TAGS
        ):
            return False
        parent_block = block.parent.block
        return cum_excess[parent_block.end_line] <= cum_excess[parent_block.first_line]

    return np.array(
        [
            excess > 0 and not is_prose(line)
            for line, excess in zip(lines, excess_link_chars, strict=True)
        ],
        bool,
    )


def detect_boilerplate(lines: list[Line]) -> np.ndarray:
    """Return a mask of lines inside elements whose tag or attributes mark them as boilerplate.

    A form or an element flagged by its attributes is treated as a page wrapper instead if it contains the title
    and most of the text, or an entire titled article.
    """
    cum_chars = [0, *accumulate(len(line.text) for line in lines)]
    cum_titles = [0, *accumulate(line.block.tag == "h1" for line in lines)]
    titled_articles = {
        line.block.article for line in lines if line.block.tag == "h1"
    } - {None}
    main_article = titled_articles.pop() if len(titled_articles) == 1 else None
    memo = {None: False}

    def is_wrapper(element: Element) -> bool:
        start, end = element.first_line, element.end_line
        if element.tag in BOILERPLATE_TAGS or cum_titles[start] == cum_titles[end]:
            return False
        has_article = (
            main_article not in (None, element.article)
            and cum_titles[end] - cum_titles[start] == cum_titles[-1]
        )
        return has_article or 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]

    def is_boilerplate(element: Element | None) -> bool:
        wrappers = []
        while element not in memo:
            if is_wrapper(element):
                wrappers.append(element)
                element = element.parent.furniture
            else:
                memo[element] = True
        memo.update(dict.fromkeys(wrappers, memo[element]))
        return memo[element]

    return np.array([is_boilerplate(line.block.furniture) for line in lines], bool)


def detect_comment_threads(
    lines: list[Line], groups: list[Element], is_link_list: np.ndarray
) -> np.ndarray:
    """Return a mask of lines in user comments that no class or id identifies. ``groups`` are the multi-line blocks.

    Comments are either untitled articles nested in an article that has its own paragraphs, or similar siblings
    that each start with an author signature and either have a timestamp in it or end with the same link, such as
    "Reply".
    """
    similar_posts = defaultdict(list)
    for group in groups:
        first_line = lines[group.first_line]
        last_idx = group.end_line - 1
        if (
            group.tag in _POST_TAGS
            and _is_signature(first_line)
            and (first_line.has_time or is_link_list[last_idx])
        ):
            similar_posts[
                group.kind, first_line.has_time or lines[last_idx].text
            ].append(group)

    cum_headings = [0, *accumulate(line.block.tag in ("h1", "h2") for line in lines)]
    depth_deltas = np.zeros(len(lines) + 1, np.int64)
    for posts in similar_posts.values():
        # Require the thread to follow the title, so that layout columns are not mistaken for comments.
        if (
            len(posts) > 1
            and 0
            < cum_headings[posts[0].first_line]
            == cum_headings[posts[-1].end_line]
        ):
            for post in posts:
                depth_deltas[post.first_line] += 1
                depth_deltas[post.end_line] -= 1

    prose_articles = {line.block.article for line in lines if line.block.tag == "p"} - {
        None
    }
    titled_articles = {
        line.block.article for line in lines if line.block.tag in ("h1", "h2")
    } | {None}
    is_nested = [
        (article := line.block.article) not in titled_articles
        and article.parent.article in prose_articles
        for line in lines
    ]
    return (np.cumsum(depth_deltas[:-1]) > 0) | np.array(is_nested, bool)


def _is_signature(line: Line) -> bool:
    is_short = len(line.text) <= MAX_SIGNATURE_CHARS
    return (
        is_short
        and line.block.tag not in HEADING_TAGS
        and not line.text.endswith(_SENTENCE_ENDS)
    )
