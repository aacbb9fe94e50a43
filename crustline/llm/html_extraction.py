"""Extract the main article text from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density", 2011. Each element's
density is its characters per tag, penalised by its link ratio. The element with the largest sum of
child densities is the main content node. The minimum density on the path from that node to the body
is the threshold for including other parts of the article.

Density cannot distinguish a long user comment or cookie notice from article text, so elements that
the markup identifies as boilerplate are removed first, along with comment sections. If a page has a
headline, neither a page-wide layout wrapper nor a comment thread can be the main content node.

An ``<article>`` tag is only a hint: it identifies the article's headline and keeps its low-density
parts in the output. The main content node may be outside it, and the text may continue after it.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from crustline.llm.page_tree import HEADING_TAGS, INLINE_TAGS, Element, parse_page
from crustline.llm.workers import make_text_udf

# Prose, list and table tags. These can be part of an article, but never the main content node.
PARAGRAPH_TAGS = frozenset({"p", "pre", "blockquote"})
PROSE_TAGS = HEADING_TAGS | PARAGRAPH_TAGS
CONTENT_TAGS = (
    PROSE_TAGS
    | INLINE_TAGS
    | {"ul", "ol", "li", "dl", "dd", "figure", "table", "tbody", "tr"}
)
# Minimum density sum, relative to the main node's, for an unrelated block to continue the article.
CONTINUATION_RATIO = 0.3
# Minimum fraction of link text for a block inside the article to count as a menu.
MENU_LINK_RATIO = 0.7
# Maximum length of a user comment's byline (author name and date).
SIGNATURE_CHARS = 80
# Matches a comment section heading, optionally including the comment count.
COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*((all|readers?|users?|your)\W+)?(comments?|reply|replies|responses)[\W\d]*",
    re.IGNORECASE,
)


@dataclass(slots=True)
class SubtreeStats:
    """Character and tag counts aggregated over an element and its descendants."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    headlines: int = 0
    mains: int = 0
    paragraphs: int = 0

    @property
    def is_link_list(self) -> bool:
        """Whether the subtree has multiple links that account for most of its text."""
        return self.link_tags > 1 and self.link_chars >= MENU_LINK_RATIO * self.chars


def extract_main_text(
    pages_df: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the article text of each page, without a shuffle.

    Blocks are joined with a single newline, and whitespace within each block is collapsed. Pages
    that are null, empty or have no article yield an empty string. Malformed HTML is parsed on a
    best-effort basis, and pages are never truncated. Ties in density sum go to the first element.
    All rows, including duplicates, and all other columns are kept; empty input gives empty output.
    """

    def extract_articles(batch: list[bytes]) -> pa.Array:
        return pa.array(
            [extract_article_text(page.decode(errors="replace")) for page in batch],
            pa.string(),
        )

    extract_udf = make_text_udf(pages_df.sparkSession, extract_articles, pa.string())
    return pages_df.withColumn(output_col, extract_udf(html_col))


def extract_article_text(html: str) -> str:
    """Return the article text of a single HTML page."""
    page = _Page(_remove_boilerplate(parse_page(html)))
    blocks = (" ".join(block.split()) for block in page.blocks(page.article_parts()))
    return "\n".join(filter(None, blocks))


def composite_density(stats: SubtreeStats, body_stats: SubtreeStats) -> float:
    """Return characters per tag, scaled by a logarithmic factor that penalises links.

    Zero denominators are replaced with 1.
    """
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    link_chars = max(stats.link_chars, 1)
    link_weight = stats.chars / max(stats.chars - stats.link_chars, 1) * link_chars
    base = math.log(
        link_weight + body_stats.link_chars / body_stats.chars * stats.chars + math.e
    )
    return (
        stats.chars
        / tags
        * math.log(stats.chars / link_chars * tags / max(stats.link_tags, 1), base)
    )


def _compute_subtree_stats(elements: list[Element]) -> dict[Element, SubtreeStats]:
    stats_by_element = {}
    for element in reversed(elements):
        stats = stats_by_element[element] = SubtreeStats(
            headlines=element.tag == "h1", mains=element.tag == "main"
        )
        for node in element.content:
            if isinstance(node, str):
                stats.chars += len(node.strip())
                continue
            child_stats = stats_by_element[node]
            stats.chars += child_stats.chars
            stats.link_chars += child_stats.link_chars
            stats.tags += child_stats.tags + 1
            stats.link_tags += child_stats.link_tags + (node.tag == "a")
            stats.headlines += child_stats.headlines
            stats.mains += child_stats.mains
            stats.paragraphs += child_stats.paragraphs
        if element.tag == "a":
            stats.link_chars = stats.chars
        elif stats.chars > stats.link_chars and not stats.paragraphs:
            stats.paragraphs = (
                1 if element.tag in PARAGRAPH_TAGS else _count_text_lines(element)
            )
    return stats_by_element


def _count_text_lines(element: Element) -> int:
    """Count an element's non-blank direct text nodes, or return 0 if it has no ``<br>`` child."""
    if not any(child.tag == "br" for child in element.children):
        return 0
    return sum(isinstance(node, str) and bool(node.strip()) for node in element.content)


def _with_descendants(
    elements: list[Element], roots: Iterable[Element]
) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _clear_elements(
    elements: list[Element], to_clear: Iterable[Element]
) -> list[Element]:
    """Empty the given elements in place, keeping them in the tree to preserve block boundaries."""
    cleared = _with_descendants(elements, to_clear)
    for element in cleared:
        element.content = []
    return [element for element in elements if element.parent not in cleared]


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    visible = _clear_elements(
        elements, [element for element in elements if element.is_unseen]
    )
    stats_by_element = _compute_subtree_stats(visible)

    def is_article_wrapper(element: Element) -> bool:
        """Detect article wrappers, which may be forms or have classes like ``sidebar-right``."""
        stats = stats_by_element[element]
        is_large = 2 * stats.chars > stats_by_element[visible[0]].chars
        return bool(stats.mains or stats.headlines and (is_large or element.in_article))

    def is_article_header(header: Element) -> bool:
        stats = stats_by_element[header]
        page_stats = stats_by_element[visible[0]]
        has_sole_headline = stats.headlines == page_stats.headlines == 1
        return (
            has_sole_headline
            and not stats.link_tags
            and header.parent is not visible[0]
        )

    def is_boilerplate(element: Element) -> bool:
        if not element.is_furniture or element.tag in ("aside", "footer", "nav"):
            return element.is_furniture
        return not (
            is_article_header if element.tag == "header" else is_article_wrapper
        )(element)

    return _clear_elements(visible, filter(is_boilerplate, visible))


class _Page:
    """A parsed page with the text densities used to locate its article.

    ``heart`` is the main content node, ``tallies`` holds subtree statistics, ``sums`` holds density
    sums, and ``declared`` is the set of elements marked up as an article or nested inside one.
    """

    def __init__(self, elements: list[Element]):
        self.elements, self.body = elements, elements[0]
        self.tallies = _compute_subtree_stats(elements)
        if comment_sections := list(filter(self._is_discussion, elements)):
            self.elements = _clear_elements(elements, comment_sections)
            self.tallies = _compute_subtree_stats(self.elements)
        self.densities = {
            element: composite_density(stats, self.tallies[self.body])
            for element, stats in self.tallies.items()
        }
        self.sums = {
            e: self._density_sum(e) for e in self.elements if e.tag not in CONTENT_TAGS
        }
        articles = [element for element in self.elements if element.is_article]
        self.declared = _with_descendants(self.elements, articles)
        self.heart = max(self._candidates(), key=self.sums.get)
        self.threshold = min(
            self.densities[element] for element in _iter_self_and_ancestors(self.heart)
        )

    def article_parts(self) -> list[Element]:
        """Return the subtrees that make up the article, in document order."""
        path = list(_iter_self_and_ancestors(self.heart))
        parts = {self.heart}
        for node in path[:-1]:
            if node.parent in self.declared:
                # Include the whole parent: its text nodes and short blocks would miss the threshold.
                parts.add(node.parent)
            siblings = node.parent.children
            parts.update(
                s for s in siblings if s is not node and self._continues(s, node)
            )
            parts.update(s for s in self._interrupted_run(node) if s is not node)
            if not any(self.tallies[part].headlines for part in parts):
                parts.update(
                    [s for s in siblings[: siblings.index(node)] if self._heads(s)][-1:]
                )
        if not any(self.tallies[part].headlines for part in parts):
            titled_articles = [
                e for e in self.elements if e.is_article and self.tallies[e].headlines
            ]
            parts.update(
                sorted(titled_articles, key=self.densities.get, reverse=True)[:1]
            )
        included = _with_descendants(self.elements, parts)
        for article in [
            e for e in self.elements if e.is_article and (e in parts or e in path)
        ]:
            if article.parent not in included:
                parts.update(self._sequels(article, parts))
        included = _with_descendants(self.elements, parts)
        return [e for e in self.elements if e in parts and e.parent not in included]

    def blocks(self, parts: list[Element]) -> Iterator[str]:
        """Yield the text between block element boundaries, skipping menus and banners."""
        buffer: list[str] = []
        stack: list[Element | str | None] = [None, *reversed(parts)]
        while stack:
            node = stack.pop()
            if node is None:
                yield "".join(buffer)
                buffer = []
            elif isinstance(node, str):
                buffer.append(node)
            elif node.tag in INLINE_TAGS or node.is_unseen:
                stack += reversed(node.content)
            elif self._is_menu(node):
                stack.append(None)
            else:
                stack += [None, *reversed(node.content), None]

    def _density_sum(self, element: Element) -> float:
        """Sum the densities of an element's children, treating direct text nodes as children."""
        return sum(
            (
                composite_density(
                    SubtreeStats(len(node.strip())), self.tallies[self.body]
                )
                if isinstance(node, str)
                else self.densities[node]
            )
            for node in element.content
        )

    def _candidates(self) -> list[Element]:
        """Return the main content node candidates, using any headline to exclude page layout."""
        headlines = [
            e for e in self.elements if e.tag == "h1" and self.tallies[e].chars
        ]
        if not headlines:
            return list(self.sums)
        if article_headlines := [
            headline for headline in headlines if headline in self.declared
        ]:
            allowed = set(self.elements) - self._surroundings(article_headlines[0])
        else:
            allowed = self._led_by(headlines[-1])
        return [element for element in self.sums if element in allowed] or list(
            self.sums
        )

    def _surroundings(self, headline: Element) -> set[Element]:
        """Return the elements around a headline that cannot be the main content node.

        These are the plain-text notices before it, the layout wrappers it shares with earlier menus
        or notices, and the comment threads after it.
        """
        index = self.elements.index(headline)
        preceding = [e for e in self.elements[:index] if e not in self.declared]
        path = set(_iter_self_and_ancestors(headline))
        before_first_h1 = takewhile(
            lambda e: not (e.tag == "h1" and self.tallies[e].chars), preceding
        )
        notices = [
            e for e in before_first_h1 if e.parent in path and self._is_notice(e)
        ]
        menus = [e for e in preceding if self.tallies[e].is_link_list]
        wrappers = {
            ancestor
            for e in menus + notices
            for ancestor in _iter_self_and_ancestors(e)
        }
        layout_wrappers = filter(self._is_frame, wrappers & path)
        threads = [
            e for e in self.elements[index:] if not e.is_article and self._is_thread(e)
        ]
        return _with_descendants(self.elements, notices + threads).union(
            layout_wrappers
        )

    def _is_notice(self, element: Element) -> bool:
        """Return whether a block's text is a single run outside any paragraph."""
        stats_by_element = self.tallies
        stats = self.tallies[element]
        while child_blocks := [
            c
            for c in element.children
            if c.tag not in INLINE_TAGS and stats_by_element[c].chars
        ]:
            element = child_blocks[0]
        is_single_run = 0 < stats.chars == stats_by_element[element].chars
        return is_single_run and not stats.paragraphs

    def _is_frame(self, wrapper: Element) -> bool:
        """Return whether an element is a layout wrapper, with at most one direct paragraph or line."""
        paragraph_count = sum(child.tag in PARAGRAPH_TAGS for child in wrapper.children)
        return paragraph_count + _count_text_lines(wrapper) < 2

    def _led_by(self, headline: Element) -> set[Element]:
        """Return the elements in the headline's block, excluding layout wrappers and comment threads.

        Falls back to the whole page if the block has no paragraphs.
        """
        index = self.elements.index(headline)
        menus = [e for e in self.elements[:index] if self.tallies[e].is_link_list]
        wrappers = {
            ancestor for menu in menus for ancestor in _iter_self_and_ancestors(menu)
        } - {headline.parent}
        block = _with_descendants(
            self.elements, set(_iter_self_and_ancestors(headline)) - wrappers
        )
        if not any(
            element.tag == "p" and self.tallies[element].chars for element in block
        ):
            block = set(self.elements)
        threads = filter(self._is_thread, self.elements[index:])
        return block - wrappers - _with_descendants(self.elements, threads)

    def _is_thread(self, element: Element) -> bool:
        """Return whether nearly all of an element's text is in multiple comment-like blocks."""
        return len(self._remarks(element)) > 1

    def _is_discussion(self, element: Element) -> bool:
        """Return whether an element is clearly a comment section, not a how-to guide or interview.

        It must have a comment section heading, or its comments must be articles nested in an article.
        """
        comments = self._remarks(element)
        if not comments or self.tallies[element].headlines or element.is_article:
            return False
        heading = element.children[0]
        if heading.tag in HEADING_TAGS and COMMENTS_HEADING_PATTERN.fullmatch(
            _get_text(heading)
        ):
            return True
        are_articles = len(comments) > 1 and all(
            comment.is_article for comment in comments
        )
        return are_articles and any(
            ancestor.is_article for ancestor in _iter_self_and_ancestors(element)
        )

    def _remarks(self, element: Element) -> list[Element]:
        """Return the comment-like children (body plus byline) if they hold nearly all the text."""
        if self.tallies[element].tags < 4:
            return []
        comments = list(filter(self._is_remark, element.children))
        other_chars = self.tallies[element].chars - sum(
            self.tallies[comment].chars for comment in comments
        )
        return comments if other_chars <= SIGNATURE_CHARS else []

    def _is_remark(self, element: Element) -> bool:
        children = element.children
        if any(child.tag in ("h1", "h2", "h3") for child in children):
            return False
        body_chars = max(
            (self.tallies[c].chars for c in children if c.tag in ("p", "div")),
            default=0,
        )
        return (
            0 < self.tallies[element].chars - body_chars <= SIGNATURE_CHARS
            and body_chars > 0
        )

    def _continues(self, sibling: Element, node: Element) -> bool:
        """Return whether a sibling of the main content node, or of an ancestor, is article content."""
        if sibling.tag in PROSE_TAGS:
            return node is self.heart and node.parent is not self.body
        if sibling not in self.sums or self.densities[sibling] < self.threshold:
            return False
        paragraphs = self._paragraphs(sibling)
        has_same_markup = (sibling.tag, sibling.classes) == (node.tag, node.classes)
        if has_same_markup and not self._is_other_story(sibling):
            shares_headline = (
                node.parent is not self.body and node.parent.children[0].tag == "h1"
            )
            if (
                sibling.classes
                or sibling.tag == "section"
                or shares_headline
                and paragraphs
            ):
                return True
        density_sum = sum(self.densities[paragraph] for paragraph in paragraphs)
        return (
            len(paragraphs) > 1
            and density_sum >= CONTINUATION_RATIO * self.sums[self.heart]
        )

    def _sequels(self, article: Element, selected: set[Element]) -> list[Element]:
        """Return the blocks after an ``<article>`` that continue its text, regardless of their size.

        A block needs two of three signals: it meets the density threshold, it contains only prose,
        and it contains or is among multiple paragraphs.
        """

        def can_continue(element: Element) -> bool:
            if element.tag == "footer" or element.is_article and element in selected:
                return False
            return not (self._is_thread(element) or self._is_other_story(element))

        siblings = article.parent.children
        following = takewhile(can_continue, siblings[siblings.index(article) + 1 :])
        candidates = [
            e for e in following if e.tag in CONTENT_TAGS or self.tallies[e].paragraphs
        ]
        total_paragraphs = sum(
            self.tallies[element].paragraphs for element in candidates
        )

        def count_signals(element: Element) -> int:
            is_dense = self.densities[element] >= self.threshold
            is_content = element.tag in CONTENT_TAGS
            paragraph_count = (
                total_paragraphs
                if is_dense or is_content
                else self.tallies[element].paragraphs
            )
            is_prose = (
                is_content
                or self._is_bare_prose(element)
                or _count_text_lines(element) > 1
            )
            return is_dense + is_prose + (paragraph_count > 1)

        return [element for element in candidates if count_signals(element) > 1]

    def _is_other_story(self, element: Element) -> bool:
        """Return whether an article starts with its own headline or a link to its full text."""
        if not (element.is_article and element.children):
            return False
        first_child_stats = self.tallies[element.children[0]]
        return (
            bool(first_child_stats.headlines)
            or 0 < first_child_stats.link_chars == first_child_stats.chars
        )

    def _interrupted_run(self, node: Element) -> list[Element]:
        """Return an element and any sibling prose blocks, however short, separated only by ads."""
        parent = node.parent
        siblings = node.parent.children
        starts_with_article = (
            siblings[0].is_article and self.tallies[siblings[0]].headlines
        )
        has_headline = parent is not self.body and (
            siblings[0].tag == "h1" or starts_with_article
        )
        if not (has_headline or parent.tag == "main"):
            return [node]
        index = siblings.index(node)
        preceding = list(self._resumptions(reversed(siblings[:index])))
        return [*reversed(preceding), node, *self._resumptions(siblings[index + 1 :])]

    def _resumptions(self, siblings: Iterable[Element]) -> Iterator[Element]:
        after_boilerplate = False
        for element in siblings:
            stats = self.tallies[element]
            if stats.link_chars == stats.chars:
                after_boilerplate = (
                    after_boilerplate or element.is_furniture or bool(stats.link_tags)
                )
            elif after_boilerplate and self._is_bare_prose(element):
                after_boilerplate = False
                yield element
            else:
                return

    def _is_bare_prose(self, element: Element) -> bool:
        """Return whether a block contains only paragraphs, with no heading or byline."""
        paragraph_chars = sum(
            self.tallies[paragraph].chars for paragraph in self._paragraphs(element)
        )
        return paragraph_chars == self.tallies[element].chars

    def _paragraphs(self, element: Element) -> list[Element]:
        """Return the ``<p>`` children of an element, or of the container holding most of its text."""
        half_chars = self.tallies[element].chars / 2
        blocks = element.children
        while dominant_blocks := [
            b for b in blocks if b in self.sums and self.tallies[b].chars > half_chars
        ]:
            blocks = dominant_blocks[0].children
        return [block for block in blocks if block.tag == "p"]

    def _heads(self, element: Element) -> bool:
        stats = self.tallies[element]
        is_site_title = bool(stats.link_tags) or element.parent is self.body
        is_title = element.tag == "h1" or element.in_article or not is_site_title
        return bool(stats.headlines) and is_title

    def _is_menu(self, element: Element) -> bool:
        stats = self.tallies[element]
        is_banner = (
            element.tag == "div"
            and stats.link_chars == stats.chars
            and not stats.headlines
        )
        return (
            element.tag not in PROSE_TAGS
            and (stats.is_link_list or is_banner)
            and self.densities[element] <= self.threshold
            and (
                element is self.heart
                or element not in _iter_self_and_ancestors(self.heart)
            )
        )


def _get_text(element: Element) -> str:
    texts, stack = [], [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            texts.append(node)
        else:
            stack += reversed(node.content)
    return "".join(texts)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent
