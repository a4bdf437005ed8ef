"""Main text extraction from web pages, using a minimum cut to label text blocks.

A linear classifier scores each block's log-odds of being content, which become the capacity of its edge from
the source or to the sink. Adjacent and sibling blocks are connected by edges whose weight grows with their
proximity in the DOM tree. The cut therefore keeps a bare link or a one-word line inside an article, and drops
a long line inside a menu.

Class and id names are only soft signals, at three confidence levels, since most boilerplate keywords are also
ordinary words.

The classifier needs no manual labels: it is trained on pages whose markup identifies the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.llm.calibration import fit_log_odds
from flamewatch.llm.frames import with_kernel_columns
from flamewatch.llm.html_blocks import Block, Element, Page
from flamewatch.llm.min_cut import solve_min_cut

(
    _BOILERPLATE,
    _HEADER,
    _ARTICLE,
    _CONTENT,
    _UNDER_TITLE,
    _BODY,
    _INSERT,
    _NAMED,
    _HINTED,
) = (1 << n for n in range(9))
_EXCLUDED_ROLES = _BOILERPLATE | _INSERT | _NAMED
_FEATURE_ROLES = (_BODY, _CONTENT, _HEADER, _BOILERPLATE, _INSERT, _NAMED, _HINTED)

# Role flags implied by an element's tag.
_ROLE_OF_TAG = {
    **dict.fromkeys(("aside", "dialog", "footer", "form", "menu", "nav"), _BOILERPLATE),
    "header": _HEADER,
    "article": _ARTICLE | _CONTENT,
    "main": _CONTENT,
}
# Class, id or role keywords for ads, reader comments and notices. Stems match anywhere in a name.
_INSERT_WORDS = frozenset("ad ads gdpr replies reply respond signup".split())
_INSERT_STEMS = re.compile(
    "adsense|advert|comment(?!ary)|consent|cookie|disqus|newsletter|sponsor",
    re.IGNORECASE,
)
# Keywords and stems for other boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """alert announcement aside complementary contentinfo dialog discussion feedback foot legal login modal nav navbar
    navigation notification overlay pager rail responses search share sharing side social tags toolbar topbar topnav
    trending""".split()
)
_BOILERPLATE_STEMS = re.compile(
    """banner|breadcrumb|copyright|disclaimer|footer|masthead|menu|notice|paginat|paywall|popup|promo|recommend
    |related|sidebar|subscri""",
    re.VERBOSE | re.IGNORECASE,
)
# Keywords for generic containers that may hold anything, and for content.
_AMBIGUOUS_WORDS = frozenset("widget widgets textwidget".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names such as "has-sidebar" or "tag-social" do not describe the element itself.
_MODIFIERS = frozenset("category has no tag with without".split())
# An id containing one of these, such as "leave-a-comment", is a reader prompt rather than a topic anchor.
_READER_COMMENT_WORDS = frozenset("add leave our post reader readers user your".split())
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CAPACITY_PER_UNIT = 100
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A container with more than this fraction of an article's non-heading text counts as its body.
_BODY_SHARE = 0.8
_FEATURES = """bias in_article_body in_content_markup in_header in_boilerplate_markup named_as_insert
    named_as_boilerplate named_vaguely link_share length title""".split()


@dataclass(frozen=True)
class BlockWeights:
    """Feature weights for a block's log-odds of being content, and penalties for labelling two blocks differently."""

    bias: float = -2.0
    in_article_body: float = 4.5
    in_content_markup: float = 0.5
    in_header: float = -5.0
    in_boilerplate_markup: float = -14.0
    named_as_insert: float = -8.0
    named_as_boilerplate: float = -6.5
    named_vaguely: float = -3.0
    link_share: float = -5.5
    length: float = 1.25
    title: float = 3.0
    adjacent: float = 1.5
    sibling: float = 0.5

    @property
    def of_features(self) -> np.ndarray:
        """The classifier coefficients, in ``_FEATURES`` order."""
        return np.array([getattr(self, name) for name in _FEATURES], float)


def fit_block_weights(
    pages: DataFrame,
    prior: BlockWeights = BlockWeights(),
    prior_strength: float = 0.05,
    sample_size: int = 500,
) -> BlockWeights:
    """Train the classifier on a hash-based sample of at most ``sample_size`` distinct, untruncated ``html`` values.

    Labels come from pages with exactly one ``<article>``. Each such page is used twice, unchanged and with its
    semantic tags and attributes stripped, so the weights generalize to pages without that markup. Pages are
    weighted equally regardless of length. A ridge penalty of ``prior_strength`` shrinks the weights towards
    ``prior``, which is returned if no page has labels. The edge weights are not trained.
    """

    def build_examples(html_batch: pa.Array) -> list:
        return [
            [_build_training_examples(Page(html)) for html in html_batch.to_pylist()]
        ]

    html_hash = F.xxhash64("html")
    downsampled = pages.select("html").filter(
        F.pmod(html_hash, max(pages.count() // sample_size, 1)) == 0
    )
    sample = downsampled.distinct().orderBy(html_hash).limit(sample_size)
    examples = with_kernel_columns(
        sample,
        "html",
        build_examples,
        "examples array<struct<cells: array<double>, share: double>>",
    )
    # Features are rounded, so at most a few thousand patterns are collected. Decimal sums are order-independent.
    sample_weights = F.sum(F.col("share").cast("decimal(20, 12)")).cast("double")
    patterns = sorted(
        examples.select(F.inline("examples"))
        .groupBy("cells")
        .agg(sample_weights)
        .collect()
    )
    if not patterns:
        return prior
    matrix, sample_weights = map(np.array, zip(*patterns))
    coefficients = fit_log_odds(
        matrix[:, 1:],
        matrix[:, 0],
        sample_weights / sample_weights.sum(),
        prior_strength,
        prior.of_features,
    )
    return replace(prior, **dict(zip(_FEATURES, coefficients.tolist())))


def with_main_text(
    pages: DataFrame, weights: BlockWeights = BlockWeights()
) -> DataFrame:
    """Add ``text`` (the content blocks of ``html`` joined by newlines), ``n_blocks`` and ``n_kept``.

    Existing columns with those names are replaced. Null, empty and boilerplate-only pages produce empty text.
    Malformed markup and pages of any length are parsed in full, and a block is dropped if its labels tie.
    Duplicate rows are processed independently, and empty input returns no rows. Does not shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return list(
            zip(
                *(
                    _extract_main_text(Page(html), weights)
                    for html in html_batch.to_pylist()
                )
            )
        )

    return with_kernel_columns(
        pages, "html", extract_batch, "text string, n_blocks int, n_kept int"
    )


def _extract_main_text(page: Page, weights: BlockWeights) -> tuple[str, int, int]:
    block_log_odds = _extract_features(page, _assign_roles(page)) @ weights.of_features
    terminal_capacities = [
        round(log_odds * _CAPACITY_PER_UNIT) for log_odds in block_log_odds.tolist()
    ]
    edges = (
        (u, v, round(cost * _CAPACITY_PER_UNIT))
        for u, v, cost in _iter_block_edges(page, weights)
    )
    content_texts = [
        block.text
        for block, is_content in zip(
            page.blocks, solve_min_cut(terminal_capacities, edges)
        )
        if is_content
    ]
    return "\n".join(content_texts), len(page.blocks), len(content_texts)


def _extract_features(page: Page, roles: list[int]) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in ``_FEATURES`` order."""
    rows = [
        (
            1,
            *(bool(roles[block.element.index] & role) for role in _FEATURE_ROLES),
            block.link_share**2,
            min(math.sqrt(len(block.text) / 200), 1),
            block.element.tag == "h1",
        )
        for block in page.blocks
    ]
    return np.array(rows, float).reshape(-1, len(_FEATURES))


def _build_training_examples(page: Page) -> list[tuple[tuple, float]]:
    """Return each distinct ``(label, *features)`` pattern with its relative frequency in the page.

    Mutates ``page`` by stripping its semantic tags and attributes.
    """
    roles = _assign_roles(page)
    if (
        sum(
            element.tag == "article" and not roles[element.index] & _EXCLUDED_ROLES
            for element in page.elements
        )
        != 1
    ):
        return []
    labels = [
        roles[block.element.index] & (_ARTICLE | _EXCLUDED_ROLES) == _ARTICLE
        for block in page.blocks
    ]
    # Skip headers, ambiguously named containers and titles outside the article: the markup cannot label them.
    labelled_indices = [
        i
        for i, (block, label) in enumerate(zip(page.blocks, labels))
        if not roles[block.element.index] & (_HEADER | _HINTED)
        and (label or block.element.tag != "h1")
    ]
    original_features = _extract_features(page, roles)
    for element in page.elements:
        element.tag, element.attributes = (
            "div" if element.tag in _ROLE_OF_TAG else element.tag
        ), {}
    variants = [
        np.column_stack([labels, features.round(1)])[labelled_indices]
        for features in (
            original_features,
            _extract_features(page, _assign_roles(page)),
        )
    ]
    pattern_counts = Counter(map(tuple, np.vstack(variants).tolist()))
    return [
        (pattern, count / pattern_counts.total())
        for pattern, count in pattern_counts.items()
    ]


def _iter_block_edges(
    page: Page, weights: BlockWeights
) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between adjacent blocks, and between siblings with the same tag and class.

    A ``<div>`` without a class gets no sibling edges, as it may hold anything.
    """
    last_index_by_key = {}
    for i, block in enumerate(page.blocks):
        element = block.element
        if i:
            tree_distance = (
                element.depth + page.blocks[i - 1].element.depth - 2 * block.fork_depth
            )
            yield i - 1, i, weights.adjacent / (
                max(tree_distance - 1, 1)
                + 2 * (tree_distance > 0 and element.tag == "div")
            )
        sibling_key = element.parent, element.tag, element.attributes.get("class")
        if sibling_key in last_index_by_key and (
            element.tag != "div" or "class" in element.attributes
        ):
            yield last_index_by_key[sibling_key], i, weights.sibling
        last_index_by_key[sibling_key] = i


def _assign_roles(page: Page) -> list[int]:
    """Return a role bitmask for each element, based on its own markup and that of its ancestors."""
    elements = page.elements
    text_lengths = [0.0] * len(elements)
    non_heading_lengths = [0.0] * len(elements)
    first_block_indices = [len(page.blocks)] * len(elements)
    has_title_or_main = [element.tag in ("h1", "main") for element in elements]
    for block_index, block in enumerate(page.blocks):
        index = block.element.index
        length = len(block.text) * (1 - block.link_share)
        text_lengths[index] += length
        non_heading_lengths[index] += length * (block.element.tag not in _HEADINGS)
        first_block_indices[index] = min(first_block_indices[index], block_index)
    for element in elements[:0:-1]:
        index = element.index
        parent_index = element.parent.index
        text_lengths[parent_index] += text_lengths[index]
        non_heading_lengths[parent_index] += non_heading_lengths[index]
        has_title_or_main[parent_index] |= has_title_or_main[index]
        first_block_indices[parent_index] = min(
            first_block_indices[parent_index], first_block_indices[index]
        )

    direct_roles = [0] * len(elements)
    blocks = [*page.blocks, None]
    for element in elements[1:]:
        direct_roles[element.index] = _infer_element_role(
            element, blocks[first_block_indices[element.index]]
        )
        if (
            has_title_or_main[element.index]
            and text_lengths[element.index] > text_lengths[0] / 2
        ):
            # An element containing the title and most of the text is a page wrapper, regardless of its name.
            direct_roles[element.index] &= ~(_EXCLUDED_ROLES | _HINTED | _HEADER)
    roles = _propagate_roles(elements, direct_roles, set())
    article_containers = _find_article_containers(elements, roles, non_heading_lengths)
    if any(roles[element.index] & (_NAMED | _HINTED) for element in article_containers):
        roles = _propagate_roles(elements, direct_roles, article_containers)

    _mark_subtrees(
        elements, roles, _find_title_containers(page, roles, text_lengths), _UNDER_TITLE
    )
    body = _find_article_body(page, roles)
    _mark_subtrees(
        elements,
        roles,
        {
            element
            for element in elements
            if element is body or _continues(body, element)
        },
        _BODY,
    )
    return roles


def _propagate_roles(
    elements: list[Element], direct_roles: list[int], article_containers: set[Element]
) -> list[int]:
    """Combine each element's roles with those inherited from its ancestors.

    ``_NAMED`` and ``_HINTED`` are cleared at ``<main>`` and ``article_containers``, where names only describe wrappers.
    """
    roles = [0] * len(elements)
    for element in elements[1:]:
        cleared_roles = (
            _NAMED | _HINTED
            if element.tag == "main" or element in article_containers
            else 0
        )
        roles[element.index] = (
            direct_roles[element.index] | roles[element.parent.index]
        ) & ~cleared_roles
    return roles


def _find_article_containers(
    elements: list[Element], roles: list[int], non_heading_lengths: list[float]
) -> set[Element]:
    """Return the longest ``<article>``, ignoring comments and ads, and its descendants holding nearly all its text."""
    articles = (
        element
        for element in elements
        if element.tag == "article"
        and not roles[element.index] & (_BOILERPLATE | _INSERT)
    )
    if (
        main_article := max(
            articles,
            key=lambda article: non_heading_lengths[article.index],
            default=None,
        )
    ) is None:
        return set()
    containers = {main_article}
    length_threshold = _BODY_SHARE * non_heading_lengths[main_article.index]
    for element in elements[main_article.index :]:
        if (
            non_heading_lengths[element.index] > length_threshold
            and element.parent in containers
        ):
            containers.add(element)
    return containers


def _mark_subtrees(
    elements: list[Element], roles: list[int], roots: set[Element], role: int
) -> None:
    """Set ``role`` on ``roots`` and all their descendants, updating ``roles`` in place."""
    for element in elements:
        if element in roots or (element.parent and roles[element.parent.index] & role):
            roles[element.index] |= role


def _find_title_containers(
    page: Page, roles: list[int], text_lengths: list[float]
) -> set[Element]:
    """Return each title's nearest non-header ancestor with more text than the title, falling back to ``<main>``."""
    containers = set()
    for title in page.elements:
        if (
            title.tag == "h1"
            and text_lengths[title.index]
            and not roles[title.index] & _EXCLUDED_ROLES
        ):
            container = title
            while container.parent and (
                text_lengths[container.index] <= text_lengths[title.index]
                or roles[container.index] & _HEADER
            ):
                container = container.parent
            containers.add(container)
    return containers or {element for element in page.elements if element.tag == "main"}


def _continues(body: Element, candidate: Element) -> bool:
    """Return whether ``candidate`` continues the article body, as a sibling section or a sibling of the same class."""
    if (
        candidate.parent is not body.parent
        or candidate.tag != body.tag
        or body.tag == "article"
    ):
        return False
    body_class = body.attributes.get("class")
    return candidate.attributes.get("class") == body_class and (
        body_class is not None or body.tag == "section"
    )


def _find_article_body(page: Page, roles: list[int]) -> Element:
    """Return the element with the most non-link text directly under it, or its enclosing ``<article>``.

    Scores are boosted where semantic markup or a title indicates the article.
    """
    scores = [0.0] * len(page.elements)
    block_counts = Counter(block.element for block in page.blocks)
    for block in page.blocks:
        if not roles[block.element.index] & (_EXCLUDED_ROLES | _HEADER):
            container = block.element
            block_score = (len(block.text) + 40) * (1 - block.link_share)
            block_score /= 1 + 3 * bool(roles[container.index] & _HINTED)
            # An element split into paragraphs by line breaks is itself their container.
            has_multiple_blocks = (
                container.tag in ("div", "section") and block_counts[container] > 1
            )
            if not has_multiple_blocks and container.tag not in (
                "article",
                "main",
                "body",
                "td",
                "",
            ):
                container = container.parent
            scores[container.index] += block_score
            if container.parent:
                scores[container.parent.index] += block_score / 3

    def score_candidate(element: Element) -> float:
        role = roles[element.index]
        markup_boost = 1 + 3 * bool(role & _ARTICLE) + bool(role & _CONTENT)
        return (
            scores[element.index] * markup_boost * (1 + 7 * bool(role & _UNDER_TITLE))
        )

    body = max(page.elements, key=score_candidate)
    while roles[body.index] & _ARTICLE and body.tag != "article":
        body = body.parent
    return body


def _infer_element_role(element: Element, first_block: Block | None) -> int:
    """Infer an element's role flags from its tag, its attributes and the first block inside it."""
    role = _ROLE_OF_TAG.get(element.tag, 0)
    if not element.attributes or element.tag in ("html", "body"):
        return role
    for attribute in _NAMING_ATTRIBUTES:
        for name in element.attributes.get(attribute, "").split():
            if (words := _words(name)).isdisjoint(_MODIFIERS):
                name_role = _infer_role_from_name(name, words)
                if (
                    name_role
                    and attribute == "id"
                    and _is_anchor(element, first_block, words, name_role)
                ):
                    name_role = _HINTED
                role |= (
                    name_role
                    | _CONTENT * bool(words & _CONTENT_WORDS)
                    | _HEADER * ("header" in words)
                )
    return role


def _infer_role_from_name(name: str, words: set[str]) -> int:
    if words & _INSERT_WORDS or _INSERT_STEMS.search(name):
        return _INSERT
    if words & _BOILERPLATE_WORDS or _BOILERPLATE_STEMS.search(name):
        return _NAMED
    return _HINTED * bool(words & _AMBIGUOUS_WORDS)


def _is_anchor(
    element: Element, first_block: Block | None, words: set[str], name_role: int
) -> bool:
    """Return whether an id may just be a link anchor for a topic.

    "Comments" alone does not qualify, since it too often heads a reader comment section.
    """
    matches_heading = (
        first_block is not None
        and first_block.element.tag in _HEADINGS
        and words <= _words(first_block.text)
    )
    if name_role == _INSERT:
        return (
            matches_heading
            and len(words) > 1
            and words.isdisjoint(_READER_COMMENT_WORDS)
        )
    return matches_heading or element.tag == "section" or element.tag in _HEADINGS


def _words(name: str) -> set[str]:
    return {word.lower() for word in _WORD.findall(name)}
