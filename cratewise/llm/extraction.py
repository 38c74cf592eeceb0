"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

An element's density is its characters per tag, penalized for links. The container whose children have the highest
density sum is the content root, and the minimum density on its path to the body is the threshold for any additional
content. Elements explicitly marked as boilerplate are scored like links and never returned. A class or ID that merely
contains a boilerplate keyword, such as "market-share", only lowers the density. Notices and user comments are as dense
as articles, so unlabeled ones are detected by position and structure: notices precede the title container, and
comments are similar sibling containers with bylines that follow a complete article. The search for the content root
covers the whole page; an ``article`` element is a hint that supplements the density-based selection.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from cratewise.llm.dom import BLOCKS, CONTAINERS, HEADINGS, PARAGRAPHS, Element, Page
from cratewise.llm.texts import map_text_blocks

# Tags, ARIA roles and class/ID keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe""".split()
)
# Keywords that describe an element's position or layout rather than its topic.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons container content entry form global icons
    inner item items left link links list main page post posts primary reader right secondary section site slot stories
    story text thread top unit user widget wrap wrapper""".split()
)
_SECTIONING_TAGS = frozenset("article main section".split())
# Modifier and taxonomy classes, such as "has-sidebar" or "tag-cookies", which don't identify the element's own role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)(?:[-_]|(?=[A-Z]))\S*"
)
_LAYOUT_TAGS = frozenset("div section td tr".split())
_BYLINE_TAGS = frozenset("a b cite span strong time".split())
_ARTICLE_HEADER = re.compile(r"\b(?:article|entry|post|story)[-_]*header", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_EXTRA_SPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")

# Minimum fraction of the highest density sum that another subtree needs to count as content.
_MIN_SUM_SHARE = 0.3
# Density multiplier for elements whose class or ID suggests boilerplate but is ambiguous.
_SUSPECTED_BOILERPLATE_SHARE = 0.5
# Text shorter than this is treated as a label, such as a name or list heading.
_SENTENCE_CHARS = 40


def extract_main_text(pages_df: DataFrame, separator: str = "\n") -> DataFrame:
    """Extract the main content of each full ``html`` page into ``text``, replacing any such column, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks are joined with
    ``separator`` in document order. NULL, empty and boilerplate-only pages give an empty string. Density ties go to the
    first subtree. Malformed or deeply nested markup is parsed on a best-effort basis, and duplicate rows get the same
    result. A task loads even a very long page in full, using time and memory linear in its length.
    """

    def extract_batch(markups: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(markup or "", separator) for markup in markups.to_pylist()],
            pa.string(),
        )

    return pages_df.withColumn("text", map_text_blocks("html", extract_batch, "string"))


def main_text(markup: str, separator: str = "\n") -> str:
    page = Page(markup)
    is_content = _select_article_elements(page.elements, _compute_subtree_stats(page))
    lines = groupby(
        (run for run in page.runs if is_content[run[1]]), key=lambda run: run[2]
    )
    blocks = (
        _EXTRA_SPACE.sub(" ", "".join(run[0] for run in runs)).strip()
        for _, runs in lines
    )
    return separator.join(filter(None, blocks))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a logarithmic factor that approaches zero as links dominate."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return chars / tags * math.log(inverse_link_ratio, max(link_penalty, math.e))


@dataclass(slots=True)
class _SubtreeStats:
    own_chars: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    has_main: bool = False
    has_title: bool = False
    has_menu: bool = False
    in_section: bool = False
    is_furniture: bool = False
    is_doubted: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def _compute_subtree_stats(page: Page) -> list[_SubtreeStats]:
    """Aggregate counts bottom-up (in reverse document order), then compute each element's density and density sum."""
    stats = [_SubtreeStats() for _ in page.elements]
    for text, idx, _ in page.runs:
        stats[idx].own_chars += len(text.strip())
    page_chars = sum(subtree.own_chars for subtree in stats)
    for element, subtree in zip(page.elements, stats):
        parent = stats[element.parent]
        subtree.in_section = parent.in_section or element.tag in _SECTIONING_TAGS
        subtree.is_furniture, is_suspected = _detect_boilerplate_markup(
            element, parent.in_section
        )
        subtree.is_doubted = parent.is_doubted or is_suspected
    for element, subtree in zip(reversed(page.elements), reversed(stats)):
        subtree.chars = subtree.own_chars
        subtree.has_main, subtree.has_title, subtree.has_menu = (
            element.tag == "main",
            element.tag == "h1",
            element.tag == "nav",
        )
        for idx in element.children:
            child = stats[idx]
            subtree.chars += child.chars
            subtree.tags += child.tags + 1
            subtree.link_chars += child.link_chars
            subtree.link_tags += child.link_tags + (
                child.is_furniture or page.elements[idx].tag == "a"
            )
            subtree.has_main |= child.has_main
            subtree.has_title |= child.has_title
            subtree.has_menu |= child.has_menu
        # Some sites wrap the whole page in a form or in an element with a class like "sidebar-left".
        spans_page = (subtree.has_title and 2 * subtree.chars > page_chars) or (
            subtree.has_menu and subtree.chars == page_chars
        )
        is_page_wrapper = spans_page and element.tag in ("article", "div", "form")
        subtree.is_furniture &= not (subtree.has_main or is_page_wrapper)
        if subtree.is_furniture or (
            element.tag == "a" and "href" in element.attribute_text.lower()
        ):
            subtree.link_chars, subtree.link_tags = subtree.chars, subtree.tags

    link_ratio = stats[0].link_chars / max(page_chars, 1)
    for element, subtree in zip(reversed(page.elements), reversed(stats)):
        weight = _SUSPECTED_BOILERPLATE_SHARE if subtree.is_doubted else 1
        subtree.density = weight * composite_density(
            subtree.chars,
            subtree.tags,
            subtree.link_chars,
            subtree.link_tags,
            link_ratio,
        )
        if element.tag in CONTAINERS:
            own_density = weight * composite_density(
                subtree.own_chars, 0, 0, 0, link_ratio
            )
            subtree.density_sum = own_density + sum(
                stats[child].density for child in element.children
            )
    for element, subtree in zip(page.elements, stats):
        subtree.is_furniture |= stats[element.parent].is_furniture
    return stats


def _detect_boilerplate_markup(element: Element, in_section: bool) -> tuple[bool, bool]:
    """Return whether an element is explicitly marked as boilerplate, and whether its class or ID suggests it is.

    A header counts as a site header only outside content sections. Inside one, it holds the article's title and lead.
    """
    is_content_header = in_section or bool(
        _ARTICLE_HEADER.search(element.attribute_text)
    )
    has_boilerplate_tag = element.tag in _BOILERPLATE_TAGS or (
        element.tag == "header" and not is_content_header
    )
    if has_boilerplate_tag or not element.attribute_text:
        return has_boilerplate_tag, False
    attrs = element.attributes()
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return True, False
    # Heading IDs are often derived from the heading text, and inline classes like "comment" are syntax highlighting.
    is_paragraph = element.tag in PARAGRAPHS
    is_container = element.tag in CONTAINERS
    names = (
        attrs.get("class", "") * (is_paragraph or is_container)
        + " "
        + attrs.get("id", "") * is_container
    )
    keywords = (
        _BOILERPLATE_WORDS - {"header"} if is_content_header else _BOILERPLATE_WORDS
    )
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)}
        for name in _DESCRIPTIVE_NAME.sub("", names).split()
    )
    matches = [words - _LAYOUT_WORDS for words in word_sets if words & keywords]
    has_boilerplate_name = any(words <= keywords for words in matches)
    return has_boilerplate_name or attrs.get(
        "role", ""
    ).lower() in _BOILERPLATE_ROLES, bool(matches)


def _select_article_elements(
    elements: list[Element], stats: list[_SubtreeStats]
) -> list[bool]:
    """Return a boolean mask of the elements that belong to the article."""
    title, title_container = _find_title_container(elements, stats)
    if title_container:
        _mark_as_boilerplate(
            elements,
            stats,
            [
                *_find_notices(elements, stats, title_container),
                *_find_comment_threads(elements, stats, title_container),
            ],
        )
    best_subtrees = _find_best_subtrees(elements, stats)
    path = _path_to_root(elements, best_subtrees[0])
    threshold = min(stats[idx].density for idx in path)
    selected = _find_dense_subtrees(elements, stats, best_subtrees, path, threshold)
    selected |= _find_hinted_content(elements, stats, best_subtrees, path, selected)
    if title_container and title_container in path:
        selected.add(title)
    elif title_container and _is_lead(elements, stats, title_container, path):
        selected.add(title_container)

    is_included = [False] * len(elements)
    is_byline = [False] * len(elements)
    for idx, (element, subtree) in enumerate(zip(elements, stats)):
        is_noise = (
            element.tag in CONTAINERS
            and subtree.density < threshold
            and _has_no_prose(elements, stats, idx)
        )
        is_included[idx] = (idx in selected or is_included[element.parent]) and not (
            subtree.is_furniture or is_noise
        )
        is_byline[idx] = element.tag == "header" or (
            element.tag not in BLOCKS and is_byline[element.parent]
        )
    return [included and not byline for included, byline in zip(is_included, is_byline)]


def _path_to_root(elements: list[Element], idx: int) -> list[int]:
    """Return the indices of an element and its ancestors, ending with the body."""
    path = [idx]
    while path[-1]:
        path.append(elements[path[-1]].parent)
    return path


def _find_title_container(
    elements: list[Element], stats: list[_SubtreeStats]
) -> tuple[int, int]:
    """Return the indices of the page's unique title and its container, each defaulting to the body (0).

    The container is the enclosing ``article``, or else the nearest ancestor with additional non-link text.
    """
    titles = [
        idx
        for idx, element in enumerate(elements)
        if element.tag == "h1" and not stats[idx].is_furniture
    ]
    if len(titles) != 1:
        return 0, 0
    title, *ancestors = _path_to_root(elements, titles[0])
    articles = (idx for idx in ancestors if elements[idx].tag == "article")
    containers = (
        idx
        for idx in ancestors
        if _non_link_chars(stats[idx]) > _non_link_chars(stats[title])
    )
    return title, next(chain(articles, containers), 0)


def _non_link_chars(subtree: _SubtreeStats) -> int:
    return subtree.chars - subtree.link_chars


def _is_lead(
    elements: list[Element],
    stats: list[_SubtreeStats],
    title_container: int,
    path: list[int],
) -> bool:
    """Return whether the content root is in the title container's next sibling and doesn't start with a heading."""
    siblings = elements[elements[title_container].parent].children
    next_sibling = next(
        (
            idx
            for idx in siblings
            if idx > title_container and not stats[idx].is_furniture
        ),
        None,
    )
    return next_sibling in path and not any(
        elements[child].tag in HEADINGS for child in elements[path[0]].children[:1]
    )


def _find_notices(
    elements: list[Element], stats: list[_SubtreeStats], title_container: int
) -> list[int]:
    """Return the containers before the title container, unless their text is far longer than both it and a sentence."""
    path = _path_to_root(elements, title_container)
    preceding = [
        sibling
        for child, parent in pairwise(path)
        for sibling in elements[parent].children
        if sibling < child
    ]
    preceding = [idx for idx in preceding if elements[idx].tag in CONTAINERS]
    preceding_chars = sum(_non_link_chars(stats[idx]) for idx in preceding)
    container_chars = max(_non_link_chars(stats[title_container]), _SENTENCE_CHARS)
    return preceding if container_chars >= _MIN_SUM_SHARE * preceding_chars else []


def _find_comment_threads(
    elements: list[Element], stats: list[_SubtreeStats], title_container: int
) -> list[int]:
    """Return the comment threads after the title container.

    If that container is only a lead, however long, what follows is the article body and no threads are returned.
    """
    last_descendant = title_container
    while elements[last_descendant].children:
        last_descendant = elements[last_descendant].children[-1]
    paragraphs = (
        idx
        for idx in range(title_container, last_descendant + 1)
        if elements[idx].tag in PARAGRAPHS - HEADINGS
    )
    follows_article = (
        sum(stats[idx].chars > 0 and not stats[idx].is_furniture for idx in paragraphs)
        > 1
    )
    if elements[title_container].tag == "header" or not (
        follows_article or elements[title_container].tag == "article"
    ):
        return []
    following = range(last_descendant + 1, len(elements))
    return [
        idx
        for idx in following
        if _is_comment_thread(
            elements, stats, elements[idx], stats[idx], follows_article
        )
    ]


def _mark_as_boilerplate(
    elements: list[Element], stats: list[_SubtreeStats], indices: list[int]
) -> None:
    """Mark the given subtrees as boilerplate and subtract their densities from their parents' density sums."""
    for idx in indices:
        if not stats[idx].is_furniture:
            stats[elements[idx].parent].density_sum -= stats[idx].density
            stack = [idx]
            while stack:
                stats[current := stack.pop()].is_furniture = True
                stack.extend(elements[current].children)


def _is_comment_thread(
    elements: list[Element],
    stats: list[_SubtreeStats],
    element: Element,
    subtree: _SubtreeStats,
    follows_article: bool,
) -> bool:
    """Return whether an element has two or more same-class posts with bylines and less than a sentence of other text.

    If ``follows_article`` is true, ``article`` elements count as posts even without a byline.
    """

    def is_byline(idx: int) -> bool:
        tag, element_stats = elements[idx].tag, stats[idx]
        has_byline_markup = tag in _BYLINE_TAGS or (
            element_stats.link_chars > 0 and tag not in HEADINGS
        )
        return has_byline_markup and element_stats.chars < _SENTENCE_CHARS

    def is_post(idx: int) -> bool:
        candidate = elements[idx]
        if candidate.tag == "article" and follows_article:
            return True
        if (
            candidate.tag not in ("article", "div")
            or stats[idx].own_chars
            or not stats[idx].chars
        ):
            return False
        return is_byline(
            next(child for child in candidate.children if stats[child].chars)
        )

    posts = list(filter(is_post, element.children))
    if (
        len(posts) < 2
        or subtree.chars - sum(stats[post].chars for post in posts) >= _SENTENCE_CHARS
    ):
        return False
    return len({elements[post].attributes().get("class") for post in posts}) == 1


def _find_hinted_content(
    elements: list[Element],
    stats: list[_SubtreeStats],
    best_subtrees: list[int],
    path: list[int],
    dense_subtrees: set[int],
) -> set[int]:
    """Return the content identified by semantic markup, to supplement ``dense_subtrees``.

    This includes their enclosing articles, the best article with a title, high-scoring articles that aren't teasers,
    siblings that continue these articles, and any ``main`` element that doesn't contain the content root.
    """
    best_sums = [stats[best].density_sum for best in best_subtrees]
    min_sum = _MIN_SUM_SHARE * best_sums[0]
    enclosing_article = [0] * len(elements)
    for idx, element in enumerate(elements):
        enclosing_article[idx] = (
            idx if element.tag == "article" else enclosing_article[element.parent]
        )
    candidates = [idx for idx, subtree in enumerate(stats) if not subtree.is_furniture]
    candidate_articles = [idx for idx in candidates if elements[idx].tag == "article"]
    titled_article = max(
        (idx for idx in candidate_articles if stats[idx].has_title),
        key=best_sums.__getitem__,
        default=0,
    )
    high_scoring = (
        idx
        for idx in candidate_articles
        if best_sums[idx] >= min_sum and not _is_teaser(elements, stats, idx)
    )
    articles = {
        titled_article,
        *high_scoring,
        *(enclosing_article[idx] for idx in dense_subtrees),
    }.intersection(candidate_articles)
    selected = articles | (
        {idx for idx in candidates if elements[idx].tag == "main"} - set(path)
    )

    for parent in {elements[article].parent for article in articles}:
        siblings = [
            idx for idx in elements[parent].children if not stats[idx].is_furniture
        ]
        sibling_articles = [idx for idx in siblings if elements[idx].tag == "article"]
        content = [
            idx
            for idx in sibling_articles
            if idx in articles or best_sums[idx] >= min_sum
        ]
        selected.update(
            idx
            for idx in sibling_articles
            if content[0] <= idx <= content[-1] or not _is_teaser(elements, stats, idx)
        )
        selected.update(
            body
            for lead, body in pairwise(siblings)
            if lead == titled_article and best_sums[body] >= min_sum
        )
        text_siblings = [
            idx
            for idx in siblings
            if elements[idx].tag not in ("article", *_LAYOUT_TAGS)
        ]
        if sum(stats[idx].density for idx in text_siblings) >= min_sum:
            selected.update(text_siblings)
    return selected


def _is_teaser(elements: list[Element], stats: list[_SubtreeStats], idx: int) -> bool:
    """Return whether an article has a link or its own heading, which suggests it is a teaser for another article."""
    return stats[idx].link_chars > 0 or any(
        elements[child].tag in HEADINGS for child in elements[idx].children
    )


def _has_no_prose(
    elements: list[Element], stats: list[_SubtreeStats], idx: int
) -> bool:
    """Return whether a container is a link list with at most a label, or suspected boilerplate with no child blocks."""
    container, subtree = elements[idx], stats[idx]
    if 2 * subtree.link_chars > subtree.chars:
        return (
            sum(
                stats[child].chars
                for child in container.children
                if not stats[child].link_chars
            )
            < _SENTENCE_CHARS
        )
    has_suspect_name = subtree.is_doubted and not stats[container.parent].is_doubted
    return has_suspect_name and not any(
        elements[child].tag in BLOCKS for child in container.children
    )


def _find_best_subtrees(
    elements: list[Element], stats: list[_SubtreeStats]
) -> list[int]:
    """For each element, return the index of the element in its subtree with the highest density sum."""
    best = list(range(len(elements)))
    for idx in reversed(best[:]):
        for child in elements[idx].children:
            if (
                not stats[child].is_furniture
                and stats[best[child]].density_sum > stats[best[idx]].density_sum
            ):
                best[idx] = best[child]
    return best


def _find_dense_subtrees(
    elements: list[Element],
    stats: list[_SubtreeStats],
    best_subtrees: list[int],
    path: list[int],
    threshold: float,
) -> set[int]:
    """Return the content root, siblings that continue it, and the best subtree of each branch meeting the threshold.

    If the content root is inside a ``main`` element, only that element's branches are searched.
    """
    content_root, selected = path[0], {path[0]}
    if len(path) > 2 and elements[content_root].tag not in ("article", "main"):
        selected.update(
            sibling
            for sibling in elements[path[1]].children
            if _is_continuation(elements[sibling], elements[content_root])
        )
    stack = [next((idx for idx in path if elements[idx].tag == "main"), 0)]
    while stack:
        idx = stack.pop()
        if stats[idx].density >= threshold and not stats[idx].is_furniture:
            if (
                stats[best_subtrees[idx]].density_sum
                >= _MIN_SUM_SHARE * stats[content_root].density_sum
            ):
                selected.add(best_subtrees[idx])
            stack.extend(elements[idx].children)
    return selected


def _is_continuation(sibling: Element, content_root: Element) -> bool:
    """Return whether a sibling continues the content. Layout elements need matching attributes; all others qualify."""
    return sibling.tag not in _LAYOUT_TAGS or (
        sibling.attribute_text == content_root.attribute_text
        and (bool(content_root.attribute_text) or content_root.tag == "section")
    )
