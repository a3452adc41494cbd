"""Main content extraction from web pages using tag path ratios (Wu et al., 2013).

The paragraphs of an article share a root-to-leaf tag path, and that path contains far more text and
punctuation than any other. For each page:

1. *Aggregate* the non-link text and its punctuation per path.
2. *Combine* the two into one score, normalized by the number of parent elements that share the text.
3. *Smooth* the scores over the path tree and document order, so that headings, lists and quotations
   are boosted by the surrounding paragraphs.
4. *Threshold* relative to the top score, and keep every block of the paths that pass.

Paths under elements marked up as boilerplate (menus, adverts, comments and so on) score zero.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.batches import apply_in_slices
from cartlens.llm.columns import text_or_empty
from cartlens.llm.html_blocks import HEADINGS, Block, Page, TagPath, parse_page

DEFAULT_THRESHOLD = 0.4

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adslot advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog discussion foot footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate keywords that are also common words, so they can appear in anchors generated from headings.
_AMBIGUOUS_WORDS = frozenset("advertising alert banner foot side social".split())
_TABLE_HEAD_TAGS = frozenset(["th", "thead", "tr"])
# Classes such as has-sidebar, tag-social or post-header contain a keyword but do not indicate boilerplate.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|is|no|tag|with|without)[-_]\S*|(?:article|entry|post|story)[-_]+header)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_TAGS = frozenset("article center div form main section td".split())
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？।،]")

# Score multipliers for paths inside a declared article and for regions that follow the headline.
_ARTICLE_WEIGHT, _HEADLINE_WEIGHT = 10, 4
# Decay factor applied to a region's score per step of tree distance from the top-scoring region.
_DISTANCE_DECAY = 0.7
_SLICE_BYTES = 1 << 20


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Apply ``main_text`` to each full page and add the result as ``output_col``, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. All rows are preserved, and an
    existing column with the same name is overwritten.
    """
    extract = partial(_extract_main_text_batch, threshold=threshold)
    return pages.withColumn(
        output_col,
        apply_in_slices(extract, text_or_empty(html_col), "string", _SLICE_BYTES),
    )


def main_text(html: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return one line per block whose path scores at least ``threshold`` times the top score.

    A block is penalized for link density only to the extent that its path is also link-heavy, as in a
    further-reading list. The headline is always included. Ties between regions go to the first one.
    """
    page = parse_page(html)
    path_stats = _aggregate_path_stats(page)
    headline_index = _find_headline(page, path_stats)
    path_scores = _smooth_path_scores(page, path_stats, headline_index)

    def score_block(block: Block) -> float:
        stats = path_stats[block.path]
        non_link_ratio = max(
            1 - block.link_chars / len(block.text), stats.plain_chars / stats.chars
        )
        return path_scores.get(block.path, 0) * non_link_ratio

    blocks = enumerate(page.blocks)
    return "\n".join(
        block.text
        for i, block in blocks
        if i == headline_index or score_block(block) >= threshold
    )


@dataclass(slots=True)
class _PathStats:
    """Statistics for one tag path. ``region`` is its enclosing layout container."""

    chars: int = 0
    plain_chars: int = 0
    marks: float = 0
    first_block: int | None = None
    chars_below: int = 0
    heading: str = ""
    holds_main: bool = False
    furniture: bool = False
    in_article: bool = False
    region: TagPath | None = None


def _extract_main_text_batch(sources: pa.Array, threshold: float) -> pa.Array:
    return pa.array(
        [main_text(html, threshold) for html in sources.to_pylist()], pa.string()
    )


def _aggregate_path_stats(page: Page) -> dict[TagPath, _PathStats]:
    path_stats = {
        path: _PathStats(holds_main=path.tag in ("h1", "main"), region=path)
        for path in page.paths
    }
    for i, (path, text, link_chars) in enumerate(page.blocks):
        stats = path_stats[path]
        stats.chars += len(text)
        stats.plain_chars += len(text) - link_chars
        stats.chars_below = stats.plain_chars
        stats.marks += len(_PUNCTUATION.findall(text)) * (1 - link_chars / len(text))
        if stats.first_block is None:
            stats.first_block = i
    root, *descendants = page.paths
    for path in reversed(descendants):
        path_stats[path.parent].chars_below += path_stats[path].chars_below
        path_stats[path.parent].holds_main |= path_stats[path].holds_main
        if path.tag in HEADINGS and path_stats[path].chars:
            path_stats[path].heading = path_stats[path.parent].heading = page.blocks[
                path_stats[path].first_block
            ].text
    for path in descendants:
        stats = path_stats[path]
        parent_stats = path_stats[path.parent]
        wraps_page = (
            stats.holds_main and 2 * stats.chars_below > path_stats[root].chars_below
        )
        stats.furniture = parent_stats.furniture or _is_boilerplate(
            path, stats.heading, wraps_page
        )
        stats.in_article = (
            parent_stats.in_article or path.declares_article and not stats.furniture
        )
        if (
            path.tag not in _LAYOUT_TAGS
            or parent_stats.region.tag == "article"
            and path.tag != "article"
        ):
            stats.region = parent_stats.region
    return path_stats


def _is_boilerplate(path: TagPath, heading: str, wraps_page: bool) -> bool:
    """Return whether the tag, class, id or role indicates boilerplate. Custom tags are also checked for keywords."""
    if path.tag in _BOILERPLATE_TAGS:
        return not (path.tag == "form" and wraps_page)
    names = f"{path.tag} {path.names}" if "-" in path.tag else path.names
    if wraps_page or not names:
        return False
    words = _words(_IGNORED_CLASS_PATTERN.sub("", names))
    if path.tag in _TABLE_HEAD_TAGS:
        words -= {"header"}
    if len(words) > 1 and words == _words(heading):
        words -= _AMBIGUOUS_WORDS
    return not _BOILERPLATE_WORDS.isdisjoint(words)


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


def _score_path(path: TagPath, stats: _PathStats) -> float:
    """Score a path, penalizing text spread across many parent elements, such as comments and teasers."""
    normalizer = math.sqrt(path.box.parent.elements if path.box.parent else 1)
    text_ratio = stats.plain_chars / normalizer
    punctuation_ratio = (stats.marks + 0.1) / normalizer
    weight = _ARTICLE_WEIGHT if stats.in_article else 1
    return (
        math.sqrt(text_ratio * punctuation_ratio)
        * stats.plain_chars
        / stats.chars
        * weight
    )


def _find_headline(page: Page, path_stats: dict[TagPath, _PathStats]) -> int | None:
    """Return the block index of the first heading that mostly matches the title, falling back to an article's h1."""
    headings = [
        (i, block) for i, block in enumerate(page.blocks) if block.path.tag in HEADINGS
    ]
    for i, (path, text, _) in headings:
        shorter, longer = sorted([text, page.title], key=len)
        matches_title = 2 * len(shorter) > len(longer) and shorter in longer
        if matches_title and (
            path_stats[path].in_article or not path_stats[path].furniture
        ):
            return i
    article_h1_indices = (
        i
        for i, (path, *_) in headings
        if path.tag == "h1" and path_stats[path].in_article
    )
    return next(article_h1_indices, None)


def _smooth_path_scores(
    page: Page, path_stats: dict[TagPath, _PathStats], headline_index: int | None
) -> dict[TagPath, float]:
    """Return the score of each non-boilerplate path that has text, relative to the top-scoring region.

    Path scores are summed per region, and each region's score decays with its distance from the top
    region. A path that starts among the top region's blocks, or between them and the headline, gets
    the maximum score.
    """
    candidates = {
        path: stats
        for path, stats in path_stats.items()
        if stats.chars and not stats.furniture
    }
    region_scores = Counter()
    for path, stats in candidates.items():
        region_scores[stats.region] += _score_path(path, stats)
    prose_blocks = [
        (i, candidates[path].region)
        for i, (path, text, link_chars) in enumerate(page.blocks)
        if path in candidates and 2 * link_chars < len(text)
    ]
    if not prose_blocks:
        return {}
    if headline_index is not None:
        for region in {
            region
            for _, region in [
                entry for entry in prose_blocks if entry[0] > headline_index
            ][:2]
        }:
            region_scores[region] *= _HEADLINE_WEIGHT
    [(top_region, top_score)] = region_scores.most_common(1)
    top_indices = [i for i, region in prose_blocks if region is top_region] or [0]
    first = (
        top_indices[0]
        if headline_index is None
        else min(top_indices[0], headline_index)
    )
    last = top_indices[-1]
    if first and page.blocks[first - 1].path.tag in HEADINGS:
        first -= 1

    distances = _tree_distances(page, top_region)
    path_scores = {}
    for path, stats in candidates.items():
        score = (
            region_scores[stats.region]
            / top_score
            * _DISTANCE_DECAY ** distances[stats.region]
        )
        path_scores[path] = 1 if first <= stats.first_block <= last else score
    return path_scores


def _tree_distances(page: Page, origin: TagPath) -> dict[TagPath, int]:
    """Return the number of edges from ``origin`` to each path in the path tree."""
    distances = {}
    while origin:
        distances[origin], origin = len(distances), origin.parent
    for path in page.paths[1:]:
        distances.setdefault(path, distances[path.parent] + 1)
    return distances
