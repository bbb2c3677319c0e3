"""Extract the main text of web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios" (CIKM 2013). Content is concentrated on a few
root-to-leaf tag paths with long, punctuated blocks, while boilerplate paths have short or link-heavy blocks.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import islice, pairwise, takewhile
from math import exp, sqrt
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quaymart.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks

THRESHOLD = 0.5
_PUNCTUATION = re.compile("[.,;:!?、。！，？]")
# Path score multipliers: a penalty per boilerplate element on the path, a penalty for being outside the page's article
# or main region (if it has one), and a boost for directly following the title.
_FURNITURE_WEIGHT = 0.001
_OUTSIDE_WEIGHT = 0.2
_UNDER_TITLE_WEIGHT = 2.0
_CONTAINER_TAGS = ("article", "div", "main", "section", "td")
_WRAPPED_CONTENT_TAGS = ("blockquote", "caption", "figcaption", "h1", "pre", "td", "th")
# Gaussian smoothing kernel, keyed by block offset.
_KERNEL = {offset: exp(-(offset**2) / 2) for offset in range(-2, 3)}
_MAX_LINK_DENSITY = 0.75
# Paths that differ by more than this many tags are treated as unrelated.
_MAX_PATH_DISTANCE = 8
# Maximum number of blocks, such as a lead paragraph, between a title and the body text.
_BLOCKS_AFTER_TITLE = 3


def extract_main_text(html: Column, *, threshold: float = THRESHOLD) -> Column:
    """Return a page's content blocks in document order, space-separated, or '' if the page is null or has no content.

    Accepts any string, including malformed or very long HTML. `threshold` is the minimum score for a path to be
    selected, as a fraction of the best path's score.
    """

    def extract(pages: pa.Array) -> pa.Array:
        decoded = (
            (page.as_py() or b"").decode(errors="replace")
            for page in pages.cast(pa.binary())
        )
        return pa.array(
            [extract_text(page, threshold).encode() for page in decoded], pa.string()
        )

    return arrow_udf(extract, "string")(html)


def extract_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    return " ".join(
        block.text for block in _select_content_blocks(parse_blocks(html), threshold)
    )


def _select_content_blocks(blocks: list[Block], threshold: float) -> list[Block]:
    """Select the blocks on paths that meet the threshold, plus any interleaved headings, lists and tables."""
    by_path = defaultdict(list)
    for index, block in enumerate(blocks):
        by_path[block.element.path].append(index)
    weights = _compute_markup_weights(blocks)
    scores = {
        path: weights[path] * _score_tag_path([blocks[i] for i in indices])
        for path, indices in by_path.items()
    }
    if not any(scores.values()):
        return []
    best_path = max(scores, key=scores.get)
    best_element = max(
        (blocks[i] for i in by_path[best_path]), key=lambda block: len(block.text)
    ).element
    if best_element.furniture and not _is_page_wrapper(best_element, blocks):
        return []
    smoothed = _smooth_scores(blocks, scores)
    mean_scores = {
        path: sum(smoothed[i] for i in indices) / len(indices)
        for path, indices in by_path.items()
    }

    selected: set[int] = set()
    content_paths: set[int] = set()
    for path, indices in by_path.items():
        element = blocks[indices[0]].element
        if (
            mean_scores[path] >= threshold * mean_scores[best_path]
            and _tag_path_distance(element, best_element) <= 3
        ):
            selected.update(
                _expand_content_range(
                    blocks, _filter_to_main_container(blocks, indices, threshold)
                )
            )
            content_paths.update(
                ancestor.path for ancestor in _iter_self_and_ancestors(element)
            )

    def mean_length(path: int) -> float:
        return fmean(len(blocks[index].text) for index in by_path[path])

    @cache
    def is_content(path: int) -> bool:
        """Reject divs nested in the content, unless they occur once and have long blocks, as a lead section does."""
        element = blocks[by_path[path][0]].element
        nested_elements = takewhile(
            lambda node: node.path not in content_paths,
            islice(_iter_self_and_ancestors(element), _MAX_PATH_DISTANCE),
        )
        if element.tag in _WRAPPED_CONTENT_TAGS or all(
            node.tag != "div" for node in nested_elements
        ):
            return True
        is_repeated = len({blocks[index].element.parent for index in by_path[path]}) > 1
        return (
            not is_repeated
            and element.tag != "div"
            and mean_length(path) >= threshold * baseline_length
        )

    baseline_length = mean_length(best_path)
    return [
        block
        for block in map(blocks.__getitem__, sorted(selected))
        if block.element.furniture <= best_element.furniture
        and is_content(block.element.path)
        and (
            block.link_share <= _MAX_LINK_DENSITY
            or block.element.path == best_path
            or block.element.tag in HEADING_TAGS
        )
    ]


def _score_tag_path(blocks: list[Block]) -> float:
    """Score a path from total, per-parent and per-block measures of text length and punctuation, excluding links.

    The per-parent term favours article paragraphs, which share a parent, over comments and teasers, which do not.
    """
    length = sum(len(block.text) * (1 - block.link_share) for block in blocks)
    n_punctuation = 1 + sum(
        len(_PUNCTUATION.findall(block.text)) * (1 - block.link_share)
        for block in blocks
    )
    n_parents = len({block.element.parent for block in blocks})
    text_score = (
        length**0.25 * (length / n_parents) ** 0.55 * (length / len(blocks)) ** 0.2
    )
    return text_score**0.8 * sqrt(n_punctuation * n_punctuation / len(blocks)) ** 0.2


def _compute_markup_weights(blocks: list[Block]) -> dict[int, float]:
    """Return a score multiplier for each path, based on the page's semantic markup."""
    elements = [block.element for block in blocks if not block.element.furniture]
    has_article = any(element.article for element in elements)
    has_main = any(element.in_main for element in elements)
    paths_after_title = {
        current.path for previous, current in pairwise(elements) if previous.tag == "h1"
    }
    return {
        path: _FURNITURE_WEIGHT**element.furniture
        * _OUTSIDE_WEIGHT
        ** ((has_article and not element.article) + (has_main and not element.in_main))
        * _UNDER_TITLE_WEIGHT ** (path in paths_after_title)
        for path, element in {
            block.element.path: block.element for block in blocks
        }.items()
    }


def _smooth_scores(blocks: list[Block], path_scores: dict[int, float]) -> list[float]:
    """Average each block's path score with those of its neighbours, weighted by block offset and tag-path distance."""
    smoothed = []
    for index, block in enumerate(blocks):
        weighted_sum = total_weight = 0.0
        for offset, kernel_weight in _KERNEL.items():
            if 0 <= index + offset < len(blocks):
                neighbour = blocks[index + offset].element
                weight = (
                    kernel_weight
                    / (1 + _tag_path_distance(block.element, neighbour)) ** 2
                )
                weighted_sum = weighted_sum + weight * path_scores[neighbour.path]
                total_weight = total_weight + weight
        smoothed.append(weighted_sum / total_weight)
    return smoothed


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _tag_path_distance(left: Element, right: Element) -> int:
    """Count the tags in both paths after their common prefix, capped at `_MAX_PATH_DISTANCE`."""
    distance = 0
    while left.path != right.path and distance < _MAX_PATH_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _is_page_wrapper(element: Element, blocks: list[Block]) -> bool:
    """Check whether apparent boilerplate contains an article or nested boilerplate, as a page-wide form does."""
    contains_article = (
        element.article is not None and element.article.furniture == element.furniture
    )
    return contains_article or any(
        block.element.furniture > element.furniture for block in blocks
    )


def _find_container(element: Element, last_index: int = 0) -> Element:
    """Find the nearest container that extends to block `last_index`, starting from the enclosing article if any."""
    element = element.article or element
    while element.parent and (
        element.stop <= last_index or element.tag not in _CONTAINER_TAGS
    ):
        element = element.parent
    return element


def _filter_to_main_container(
    blocks: list[Block], indices: list[int], threshold: float
) -> list[int]:
    """Filter a path's block indices to the container with the most text on that path.

    Sibling containers are also kept. Those that match only by position must have a comparable amount of text.
    """
    containers = [_find_container(blocks[index].element) for index in indices]
    lengths = Counter[Element]()
    for index, container in zip(indices, containers, strict=True):
        lengths[container] += len(blocks[index].text)
    main = max(lengths, key=lengths.get)
    is_part_of_series = (
        main.classes or main.tag == "section" or main.stop - main.first == 1
    )
    min_length = 0 if is_part_of_series else threshold * lengths[main]
    return [
        index
        for index, element in zip(indices, containers, strict=True)
        if element is main
        or (
            element.parent is main.parent
            and not element.article
            and lengths[element] >= min_length
        )
    ]


def _is_title(element: Element) -> bool:
    return element.tag == "h1" and not element.furniture


def _expand_content_range(blocks: list[Block], indices: list[int]) -> range:
    """Expand the range spanned by `indices` to cover their container, if any, and the preceding headings."""
    start, stop = indices[0], indices[-1] + 1
    container = _find_container(blocks[start].element, indices[-1])
    if container.parent:
        start, stop = container.first, container.stop
    if container.depth > 1 and not container.article:
        lookback = range(
            start, max(start - _BLOCKS_AFTER_TITLE - 1, container.parent.first) - 1, -1
        )
        start = next(
            (index for index in lookback if _is_title(blocks[index].element)), start
        )
    while (
        start
        and blocks[start - 1].element.tag in HEADING_TAGS
        and blocks[start].element.tag != "h1"
    ):
        start -= 1
    return range(start, stop)
