"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

Article paragraphs share a tag path, which has more text and punctuation, per container and per node, than the
paths of menus, teasers and comments. These four features are computed for each path and smoothed over the path
tree, so headings and lists inherit the values of neighbouring paragraphs. They are then combined into one score
and compared with a threshold. Paths that are marked up as boilerplate or have high link density are treated as empty.
Content outside an ``<article>`` may span several sibling containers, which are then treated as one.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.sql import DataFrame

from curbstar.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    PageParser,
    TagPath,
)
from curbstar.llm.tasks import vectorize_text_function, make_text_udf

THRESHOLD = 0.4
MAX_LINK_DENSITY = 0.6

# Tags, and keywords in class names, ids and roles, that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Class names that describe an element's state or topic rather than its purpose.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile("[.,;:!?،؟।、。！，？]")

# Decay factors for propagating a feature to a child container, to a parent container, and to or from the root.
_INWARD, _OUTWARD, _PAGE_WIDE = 0.5, 0.35, 0.3
# Boost title scores, since titles are short and often sit in their own container.
_TITLE_BOOST = 2.5
# Weights for text outside any article, in a container with no title, and outside the main content containers.
_OUTSIDE_ARTICLE = 0.25
_UNTITLED = 0.5
_OUTSIDE_STORY = 0.35
# A sibling of the best container is main content if one of its paths reaches this fraction of the best path's score.
_MIN_SIBLING_SCORE_RATIO = 0.6

PathFeatures = dict[TagPath, tuple[float, ...]]


@dataclass
class _Totals:
    nodes: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace a ``text`` column with the main content blocks in page order, separated by blank lines.

    Character references are decoded. Whitespace within a block, or a single ``<br>``, collapses to one space. Null,
    empty and boilerplate-only pages yield an empty string. Pages are parsed independently and never truncated,
    so duplicate rows and nulls in other columns do not affect the result.
    """
    extract_text = partial(main_text, threshold=threshold)
    return pages.withColumn(
        "text",
        make_text_udf(
            pages.sparkSession, lambda: vectorize_text_function(extract_text), "string"
        )(html),
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of blocks whose paths score at least ``threshold`` times the page's highest score."""
    page = PageParser(
        is_unwanted=lambda names: bool(_find_boilerplate_words(names))
    ).parse(html)
    scores = score_paths(page.paths, page.blocks)
    min_score = threshold * max(scores.values(), default=0)
    selected_paths = {
        path
        for path, score in scores.items()
        if score * (_TITLE_BOOST if path.tag == "h1" else 1) >= min_score
    }
    return "\n\n".join(
        block.text for block in page.blocks if block.path in selected_paths
    )


def score_paths(paths: list[TagPath], blocks: list[Block]) -> dict[TagPath, float]:
    """Score each candidate content path as the geometric mean of its four smoothed features."""
    totals_by_path = defaultdict(_Totals)
    for block in blocks:
        totals = totals_by_path[block.path]
        totals.nodes += 1
        totals.chars += len(block.text)
        totals.link_chars += block.link_chars
        totals.marks += len(_PUNCTUATION.findall(block.text))

    article_paths = _select_subtrees(paths, lambda path: path.parent.tag == "article")
    boilerplate_paths = _find_boilerplate_paths(paths, totals_by_path, article_paths)
    container_by_path = {paths[0]: paths[0]}
    for path in paths[1:]:
        container_by_path[path] = (
            path
            if _is_container(path, article_paths)
            else container_by_path[path.parent]
        )
    features = {
        path: _compute_features(totals, container_by_path[path].elements)
        for path, totals in totals_by_path.items()
        if path not in boilerplate_paths
        and (
            totals.link_chars <= MAX_LINK_DENSITY * totals.chars
            or _is_title(path, article_paths)
        )
    }
    if not features:
        return {}
    features = _downweight_other_paths(
        features,
        lambda path: container_by_path[path].tag == "article",
        _OUTSIDE_ARTICLE,
    )
    titled_containers = {
        container_by_path[path] for path in features if path.tag == "h1"
    }
    candidate_features = _downweight_other_paths(
        features, lambda path: container_by_path[path] in titled_containers, _UNTITLED
    )
    best_path = max(
        candidate_features, key=lambda path: math.prod(candidate_features[path])
    )
    content_containers = _select_content_containers(
        best_path, features, container_by_path, titled_containers
    )
    features = _downweight_other_paths(
        features,
        lambda path: container_by_path[path] in content_containers,
        _OUTSIDE_STORY,
    )
    max_content_vector = tuple(
        map(
            max,
            zip(
                *(
                    vector
                    for path, vector in features.items()
                    if container_by_path[path] in content_containers
                )
            ),
        )
    )
    smoothed = _smooth_features(
        paths,
        features | dict.fromkeys(content_containers, max_content_vector),
        container_by_path,
    )
    return {path: _geometric_mean(smoothed[path]) for path in features}


def _select_content_containers(
    best_path: TagPath,
    features: PathFeatures,
    container_by_path: dict[TagPath, TagPath],
    titled_containers: set[TagPath],
) -> set[TagPath]:
    """Return the best path's container and siblings with similar scores, excluding any before the content's title."""
    best_container = container_by_path[best_path]
    if best_container.tag == "article" or not best_container.parent:
        return {best_container}
    # Skip single-child wrappers so that individually wrapped containers still count as siblings.
    effective_parents = {}
    for path in container_by_path:
        parent = path.parent
        is_wrapped = (
            parent
            and parent.parent
            and len(parent.children) == 1
            and parent.elements == path.elements
        )
        effective_parents[path] = effective_parents[parent] if is_wrapped else parent
    candidates = {
        container_by_path[path]
        for path, vector in features.items()
        if _is_close_to_best(vector, features[best_path])
    }
    siblings = [
        path
        for path in container_by_path
        if path in candidates
        and effective_parents[path] is effective_parents[best_container]
    ]
    siblings_up_to_best = siblings[: siblings.index(best_container) + 1]
    return set(
        siblings[
            max(
                (
                    i
                    for i, container in enumerate(siblings_up_to_best)
                    if container in titled_containers
                ),
                default=0,
            ) :
        ]
    )


def _is_close_to_best(
    vector: tuple[float, ...], best_vector: tuple[float, ...]
) -> bool:
    """Compare with the best path on all four features, or only the per-node ones, as intros have few paragraphs."""
    return (
        max(
            _geometric_mean(vector) / _geometric_mean(best_vector),
            _geometric_mean(vector[1::2]) / _geometric_mean(best_vector[1::2]),
        )
        >= _MIN_SIBLING_SCORE_RATIO
    )


def _geometric_mean(values: tuple[float, ...]) -> float:
    return math.prod(values) ** (1 / len(values))


def _compute_features(totals: _Totals, num_containers: int) -> tuple[float, ...]:
    """Compute text length and punctuation count per container and per node, with add-one smoothing to avoid zeros."""
    char_count = totals.chars - totals.link_chars + 1
    punct_count = totals.marks + 1
    return (
        char_count / min(num_containers, totals.nodes),
        char_count / totals.nodes,
        punct_count / min(num_containers, totals.nodes),
        punct_count / totals.nodes,
    )


def _downweight_other_paths(
    features: PathFeatures, is_preferred: Callable[[TagPath], bool], weight: float
) -> PathFeatures:
    """Scale features by ``weight`` for paths that do not satisfy ``is_preferred``."""
    return {
        path: (
            vector if is_preferred(path) else tuple(weight * value for value in vector)
        )
        for path, vector in features.items()
    }


def _is_container(path: TagPath, article_paths: set[TagPath]) -> bool:
    """Return False for article descendants, plain sections and prose elements other than cells with child blocks."""
    if path in article_paths or (path.names or path.tag) == "section":
        return False
    return path.tag not in PROSE_TAGS or (path.tag == "td" and bool(path.children))


def _is_title(path: TagPath, article_paths: set[TagPath]) -> bool:
    return path.tag in HEADING_TAGS and path in article_paths


def _smooth_features(
    paths: list[TagPath],
    features: PathFeatures,
    container_by_path: dict[TagPath, TagPath],
) -> PathFeatures:
    """Propagate features up and then down the tree with decay, keeping the element-wise maximum at each path."""
    smoothed = defaultdict(lambda: (0.0,) * 4, features)

    def get_edge_decay(path: TagPath, decay: float) -> float:
        if container_by_path[path] is not path:
            return 1.0
        return decay if path.parent.parent else _PAGE_WIDE

    upward_edges = [
        (path, path.parent, get_edge_decay(path, _OUTWARD))
        for path in reversed(paths[1:])
    ]
    downward_edges = [
        (path.parent, path, get_edge_decay(path, _INWARD)) for path in paths[1:]
    ]
    for source, target, decay in upward_edges + downward_edges:
        if source in smoothed:
            smoothed[target] = tuple(
                max(current, decay * incoming)
                for current, incoming in zip(smoothed[target], smoothed[source])
            )
    return smoothed


def _find_boilerplate_paths(
    paths: list[TagPath],
    totals_by_path: dict[TagPath, _Totals],
    article_paths: set[TagPath],
) -> set[TagPath]:
    """Return the paths marked as boilerplate and their descendants.

    Article headers are exempt, as are wrappers that contain the page's title or main element
    and most of its text, such as a form around the whole page.
    """
    subtree_chars = defaultdict(
        int, {path: totals.chars for path, totals in totals_by_path.items()}
    )
    paths_with_title_or_main = set()
    for path in reversed(paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]
        if path in paths_with_title_or_main or path.tag in ("h1", "main"):
            paths_with_title_or_main.update((path, path.parent))

    def is_boilerplate(path: TagPath) -> bool:
        markers = _find_boilerplate_words(path.names) | ({path.tag} & BOILERPLATE_TAGS)
        if markers == {"header"}:
            return path not in article_paths
        return bool(markers) and not (
            path in paths_with_title_or_main
            and 2 * subtree_chars[path] > subtree_chars[paths[0]]
        )

    return _select_subtrees(paths, is_boilerplate)


def _select_subtrees(
    paths: list[TagPath], is_subtree_root: Callable[[TagPath], bool]
) -> set[TagPath]:
    """Return the paths that satisfy ``is_subtree_root`` and all their descendants."""
    selected_paths = set()
    for path in paths[1:]:
        if path.parent in selected_paths or is_subtree_root(path):
            selected_paths.add(path)
    return selected_paths


@lru_cache(maxsize=4096)
def _find_boilerplate_words(names: str) -> frozenset[str]:
    return BOILERPLATE_WORDS.intersection(
        map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)))
    )
