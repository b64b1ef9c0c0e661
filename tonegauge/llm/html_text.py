"""Extract the main text from HTML pages using text-to-tag ratios.

Each line is scored by its ratio of characters to tags. The ratios are smoothed with a Gaussian
kernel and split into two clusters; consecutive lines in the upper cluster form the content regions
(Weninger, Hsu and Han, "CETR: content extraction via tag ratios", 2010).

Two refinements keep region boundaries precise. Link text and boilerplate elements are excluded from
the character counts. Regions are also snapped to the element containing most of their text, which
retains an article's headings and short paragraphs but excludes other dense text, such as comments.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.llm.corpus import text_or_empty
from tonegauge.llm.html_lines import TEXT_TAGS, Element, Line, parse_lines

# Standard deviation of the smoothing kernel, in lines.
SMOOTHING = 1.0
# Lines above this link density are treated as navigation, except for paragraphs and headings.
MAX_LINK_DENSITY = 0.5
# Score multiplier for elements that contain or directly follow the page's headline.
HEADLINE_WEIGHT = 3

_ROOT_TAGS = ("page", "html", "body")


def extract_main_text(pages: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text``, one block per line.

    All rows, including duplicates, and all other columns are preserved, except that an existing
    ``text`` column is overwritten. Null, empty and boilerplate-only pages yield an empty string.
    Malformed markup is parsed on a best-effort basis, and pages are never truncated.
    """

    @F.arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py(), smoothing) for page in documents], pa.string()
        )

    return pages.withColumn("text", extract(text_or_empty("html"))).drop("html")


def main_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Extract the main text from a single HTML page."""
    lines = parse_lines(html)
    wrapper = _find_boilerplate_wrapper(lines)
    is_candidate = np.array(
        [_is_content_candidate(line, wrapper) for line in lines], bool
    )
    if not is_candidate.any():
        return ""
    n_chars = is_candidate * np.array(
        [max(len(line.text) * (1 - line.link_share), 1) for line in lines]
    )
    ratios = np.log1p(n_chars / [line.n_tags for line in lines])
    smoothed = gaussian_smooth(ratios, smoothing)
    is_dense = smoothed >= min(
        cluster_threshold(smoothed), smoothed[is_candidate].max()
    )
    content_mask = is_candidate & _snap_to_elements(lines, is_dense, n_chars)
    return "\n".join(
        line.text for line, is_content in zip(lines, content_mask) if is_content
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, padding both ends with the edge values."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = np.concatenate(
        [np.full(radius, values[0]), values, np.full(radius, values[-1])]
    )
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Split ``values`` into two clusters and return the minimum of the upper cluster.

    The lower centroid is fixed at zero, the score of pure markup, so that a page containing only
    content is not split. The threshold minimises the squared error exactly.
    """
    descending = np.sort(values)[::-1]
    explained = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return float(descending[explained.argmax()])


def _is_content_candidate(line: Line, wrapper: Element | None) -> bool:
    is_prose = line.element.tag in TEXT_TAGS and line.element.tag != "li"
    is_navigation = line.link_share > MAX_LINK_DENSITY and not is_prose
    return line.element.furniture in (None, wrapper) and not is_navigation


def _find_boilerplate_wrapper(lines: list[Line]) -> Element | None:
    """Find an element flagged as boilerplate that actually wraps the main content, if any.

    This is a form or misleadingly named element that contains the headline and more than twice as
    much text as all non-boilerplate lines.
    """
    n_chars: Counter[Element | None] = Counter()
    for line in lines:
        n_chars[line.element.furniture] += len(line.text)
    h1_containers = {
        line.element.furniture for line in lines if line.element.tag == "h1"
    }
    if None in h1_containers:
        return None
    wrappers = (
        element for element in h1_containers if element.tag not in ("header", "nav")
    )
    largest = max(
        wrappers, key=lambda element: (n_chars[element], -element.first), default=None
    )
    return largest if n_chars[largest] > 2 * n_chars[None] else None


def _snap_to_elements(
    lines: list[Line], is_dense: np.ndarray, n_chars: np.ndarray
) -> np.ndarray:
    """Return a line mask covering the element with the most dense text and its continuations."""
    containers = [_home(line) for line in lines]
    scores: Counter[Element] = Counter()
    for line_idx in np.flatnonzero(is_dense & (n_chars > 0)):
        scores[containers[line_idx]] += n_chars[line_idx]
    h1_indices = (
        i for i, line in enumerate(lines) if n_chars[i] and line.element.tag == "h1"
    )
    h1_idx = next(h1_indices, -2)
    for element in scores:
        if element.first == h1_idx + 1 or (
            h1_idx >= 0 and element is containers[h1_idx]
        ):
            scores[element] *= HEADLINE_WEIGHT
    main = max(scores, key=scores.get)
    if main.tag in _ROOT_TAGS:
        return _select_flat_page_content(
            lines, is_dense, np.array([c is main for c in containers])
        )
    content_mask = np.zeros(len(lines), bool)
    sections = [element for element in scores if _have_same_structure(element, main)]
    start = min(s.first for s in sections)
    end = max(s.end for s in sections)
    content_mask[start:end] = True
    if main.tag != "article":
        content_mask[_find_headline_start(lines, start, end) : start] = True
    return content_mask


def _home(line: Line) -> Element:
    """Return the line's enclosing article or layout element; one-line divs count as paragraphs."""
    container = line.element.container
    while container.tag in ("div", "section") and container.end - container.first == 1:
        container = container.parent.container
    return line.element.article or container


def _have_same_structure(left: Element, right: Element) -> bool:
    """Check if tags and classes match up to the common ancestor, as in sections of one article."""
    is_distinctive = left is right
    while left is not right:
        if (
            left is None
            or right is None
            or (left.tag, left.classes) != (right.tag, right.classes)
        ):
            return False
        is_distinctive |= bool(left.classes) or left.tag == "section"
        left, right = left.parent, right.parent
    return is_distinctive


def _find_headline_start(lines: list[Line], start: int, end: int) -> int:
    """Return the content's start index, extended to any headline and lead preceding the body."""
    if not any(line.element.tag == "h1" for line in lines[start:end]):
        for line_idx in range(start - 1, -1, -1):
            if lines[line_idx].element.tag == "h1":
                return line_idx
            if lines[line_idx].link_share > MAX_LINK_DENSITY:
                break
    return start


def _select_flat_page_content(
    lines: list[Line], is_dense: np.ndarray, in_main: np.ndarray
) -> np.ndarray:
    """Return the content mask for a page with no container element to snap to.

    The mask spans the dense lines with the same tag as the longest one, plus adjacent prose.
    """
    is_prose = in_main & [
        line.element.tag in TEXT_TAGS and line.link_share <= MAX_LINK_DENSITY
        for line in lines
    ]
    candidates = np.flatnonzero(is_dense & in_main)
    tag = lines[max(candidates, key=lambda i: len(lines[i].text))].element.tag
    same_tag_indices = [i for i in candidates if lines[i].element.tag == tag]
    first = same_tag_indices[0]
    last = same_tag_indices[-1]
    while first > 0 and is_prose[first - 1]:
        first -= 1
    while last + 1 < len(lines) and is_prose[last + 1]:
        last += 1
    line_indices = np.arange(len(lines))
    is_text = np.array([line.link_share <= MAX_LINK_DENSITY for line in lines])
    return (first <= line_indices) & (line_indices <= last) & is_text
