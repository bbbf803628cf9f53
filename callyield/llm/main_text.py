"""Main content extraction from HTML by composite text density (Sun, Song and Liao, SIGIR 2011).

Articles have many characters per tag and few links; menus are the reverse. Density cannot tell
a long notice or comment from prose, so text that the markup identifies as boilerplate counts as
link text and is never returned.
"""

from dataclasses import dataclass
from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.llm import corpus
from callyield.llm.html_tree import BLOCK_TAGS, Element, Page

# Tags, and words in a class, id or role attribute, that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo related replies reply share"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_TAGS = frozenset("article main".split())
LINK_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
PARAGRAPH_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# Fraction of the best density sum that another dense subtree needs to count as main content.
MIN_RELATIVE_SCORE = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main content of ``html`` as a ``text`` column, in one pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to single spaces, and
    blocks are joined in document order, separated by a blank line.

    Returns one row per input row, including duplicates, so empty input gives empty output. Pages
    are parsed in full regardless of length or depth, and unclosed tags end with their parent. A
    page that is null, empty or all boilerplate gives an empty string. Ties between subtrees are
    broken by document order. Other columns pass through; an existing ``text`` is replaced.
    """

    def extract(documents: pa.Array) -> pa.Array:
        return pa.array((main_text(html.as_py()) for html in documents), pa.string())

    return pages.withColumn(
        "text", F.arrow_udf(extract, "string")(corpus.sanitize_text("html"))
    )


@dataclass
class SubtreeStats:
    """Totals over an element's subtree. Only blocks and links count as tags."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    has_paragraph: bool = False


def main_text(html: str) -> str:
    page = Page(html)
    is_boilerplate = _flag_boilerplate(page)
    stats = measure(page, is_boilerplate)
    is_content = _select_content(page.elements, stats, is_boilerplate)
    runs = (run for run in page.runs if is_content[run.element])
    blocks = (
        "".join(run.text for run in group)
        for _, group in groupby(runs, lambda run: run.block)
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(node: SubtreeStats, body: SubtreeStats) -> float:
    """Return characters per tag, scaled down by the node's links and the page's link text ratio."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    base = log(link_penalty + max(body.link_chars, 1) / body.chars * node.chars + e)
    return (
        node.chars
        / tags
        * log(node.chars / link_chars * tags / max(node.links, 1), base)
    )


def measure(page: Page, is_boilerplate: list[bool]) -> list[SubtreeStats]:
    """Compute each element's composite density and the sum over its children and direct text."""
    elements = page.elements
    counts_as_link = is_boilerplate.copy()
    for i, element in enumerate(elements):
        counts_as_link[i] |= element.tag == "a" or counts_as_link[element.parent]
    direct_chars = _direct_char_counts(page)
    stats = [
        SubtreeStats(chars, chars * is_link)
        for chars, is_link in zip(direct_chars, counts_as_link)
    ]
    for element, node in zip(elements[:0:-1], stats[:0:-1]):
        parent = stats[element.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (element.tag in BLOCK_TAGS or element.tag == "a")
        parent.links += node.links + (element.tag == "a")

    for i, (element, node) in enumerate(zip(elements, stats)):
        if counts_as_link[i]:
            continue
        node.density = composite_density(node, stats[0])
        if element.tag in CONTAINER_TAGS:
            node.density_sum += composite_density(
                SubtreeStats(direct_chars[i]), stats[0]
            )
        if i:
            stats[element.parent].density_sum += node.density
            stats[element.parent].has_paragraph |= element.tag in PARAGRAPH_TAGS
    return stats


def _select_content(
    elements: list[Element], stats: list[SubtreeStats], is_boilerplate: list[bool]
) -> list[bool]:
    """Flag as content the subtree with the highest density sum and any with a comparable sum.

    The threshold is the lowest density on the path from the body to the best subtree. Other
    subtrees qualify only if their whole path meets it, and link lists below it are pruned.
    """
    scope = _find_headline_article(elements, stats)
    best = max(range(scope, elements[scope].end), key=lambda i: stats[i].density_sum)
    path = _ancestor_path(elements, best)
    threshold = min(stats[i].density for i in path)
    article = scope or next((i for i in path if elements[i].tag in ARTICLE_TAGS), None)
    root = article or _expand_to_container(elements, stats, path)

    is_dense = [True] * len(elements)
    is_content = [False] * len(elements)
    for i, (element, node) in enumerate(zip(elements, stats)):
        is_dense[i] = is_dense[element.parent] and node.density >= threshold
        is_candidate = (
            is_dense[i]
            and node.density_sum >= MIN_RELATIVE_SCORE * stats[best].density_sum
        )
        contains_best = i <= best < element.end
        is_selected = (
            i == root
            or is_content[element.parent]
            or is_candidate
            and not contains_best
            and not article
        )
        is_link_list = (
            element.tag in LINK_CONTAINER_TAGS and 2 * node.link_chars > node.chars
        )
        should_prune = is_link_list and node.links and node.density < threshold
        is_content[i] = bool(is_selected and not is_boilerplate[i] and not should_prune)
    return is_content


def _find_headline_article(elements: list[Element], stats: list[SubtreeStats]) -> int:
    """Return the index of the article enclosing the page's only headline, or 0 if there is none.

    This article takes precedence over any denser text outside it.
    """
    titles = [i for i, element in enumerate(elements) if element.tag == "h1"]
    titles = [i for i in titles if stats[i].density]
    path = _ancestor_path(elements, titles[0]) if len(titles) == 1 else []
    return next((i for i in path if elements[i].tag in ARTICLE_TAGS), 0)


def _expand_to_container(
    elements: list[Element], stats: list[SubtreeStats], path: list[int]
) -> int:
    """Expand the best subtree to the container that includes its sibling headings or paragraphs."""
    for i, parent in zip(path, path[1:]):
        has_prose_sibling = parent and stats[parent].has_paragraph
        if (
            elements[i].tag in CONTAINER_TAGS
            and elements[i].tag != "section"
            and not has_prose_sibling
        ):
            return i
    return 0


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag elements whose markup indicates boilerplate, unless they wrap the main content."""
    elements = page.elements
    chars = _direct_char_counts(page)
    has_title = [element.tag in ("h1", "main") for element in elements]
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
        has_title[elements[i].parent] |= has_title[i]

    is_boilerplate = [False] * len(elements)
    in_article = [False] * len(elements)
    for i, element in enumerate(elements):
        in_article[i] = element.tag in ARTICLE_TAGS or in_article[element.parent]
        is_page_header = not in_article[i] and (
            element.tag == "header" or "header" in element.names
        )
        has_marker = element.tag in BOILERPLATE_TAGS or bool(
            element.names & BOILERPLATE_NAMES
        )
        is_wrapper = element.tag == "main" or has_title[i] and 2 * chars[i] > chars[0]
        is_boilerplate[i] = (
            is_boilerplate[element.parent]
            or (has_marker or is_page_header)
            and not is_wrapper
        )
    return is_boilerplate


def _direct_char_counts(page: Page) -> list[int]:
    chars = [0] * len(page.elements)
    for run in page.runs:
        chars[run.element] += len(run.text.strip())
    return chars


def _ancestor_path(elements: list[Element], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    return path
