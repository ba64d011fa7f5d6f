"""Extract the main text of web pages by labelling their leaf blocks with a conditional random field (CRF).

Block features include cues from ancestor tags and attributes, text statistics, and position relative
to the page's *main container*, the element with the most body text. The CRF also models the tendency
of adjacent blocks, especially those in the same element, to share a label.
"""

from __future__ import annotations

import operator
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.batches import map_texts
from clicksieve.llm.crf import Chains, Crf
from clicksieve.llm.expressions import sanitize_text
from clicksieve.llm.html_blocks import (
    CUE_BITS,
    BOILERPLATE_MASK,
    Block,
    Container,
    leaf_blocks,
    find_enclosing_section,
)
from clicksieve.llm.page_layouts import generate_synthetic_page
from clicksieve.llm.training import bounded_sample, hash_to_unit_interval

BLOCK_SEPARATOR = "\n\n"

_TAG_GROUPS = (
    "",
    "p",
    "h1",
    "h2",
    "h3 h4 h5 h6",
    "li dt dd",
    "td th",
    "pre blockquote",
)
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_LENGTH_BIN_EDGES = (12, 25, 50, 100, 200, 400)
_LINK_DENSITY_BIN_EDGES = (0.01, 0.35, 0.7, 0.95)
_SENTENCE_ENDS = '.!?…。"”»'

# Phrases that identify a short block as a notice or footer.
_BOILERPLATE_PHRASE = re.compile(
    "©|copyright|rights reserved|cookie|privacy policy|subscribe|advertisement|sponsored"
)
_SHORT_BLOCK = 300

_ARTICLE_CUES = CUE_BITS["article"] | CUE_BITS["main"] | CUE_BITS["content"]

# Score multiplier for text under the page title, so long comments are not selected as the main container.
_TITLE_BONUS = 5

# Number of raw features per block.
_N_TRAITS = 23

# A transition type encodes whether adjacent blocks share a container and whether their boilerplate cues differ.
_N_LINK_KINDS = 4

LabelledBlocks = tuple[list[Block], list[bool]]


def _content_score(block: Block) -> float:
    """Return the block's non-link text length, heavily penalized for each boilerplate cue."""
    return (
        len(block.text)
        * max(0, 1 - block.link_share)
        * 0.02 ** (block.cues & BOILERPLATE_MASK).bit_count()
    )


def _find_title_range(blocks: list[Block]) -> range:
    """Return the range from the best ``h1`` to the end of its section, ranking by article cues and then length."""
    h1_indices = [index for index, block in enumerate(blocks) if block.tag == "h1"]
    if not h1_indices:
        return range(0)
    title_index = max(
        h1_indices,
        key=lambda index: (
            blocks[index].cues & _ARTICLE_CUES > 0,
            len(blocks[index].text),
        ),
    )
    return range(title_index, find_enclosing_section(blocks[title_index]).stop)


def _score_containers(
    blocks: list[Block], title_range: range
) -> dict[Container, float]:
    """Score each container by the body text in it and in its direct children."""
    scores: dict[Container, float] = defaultdict(float)
    for index, block in enumerate(blocks):
        score = _content_score(block) * (
            _TITLE_BONUS if title_range.start < index < title_range.stop else 1
        )
        scores[block.container] += score
        if block.container.parent:
            scores[block.container.parent] += 0.6 * score
    return scores


def _extract_block_features(blocks: list[Block]) -> list[tuple]:
    title_range = _find_title_range(blocks)
    scores = _score_containers(blocks, title_range)
    main_container = max(scores, key=scores.get)
    main_range = main_container.span
    parent_range = (main_container.parent or main_container).span
    main_cues = reduce(operator.and_, (blocks[index].cues for index in main_range))
    # A cue shared by every block comes from a page-level wrapper and says nothing about the main container.
    main_is_boilerplate = any(
        main_cues & ~block.cues & BOILERPLATE_MASK for block in blocks
    )
    main_has_title = bool(title_range) and title_range.start in range(
        main_container.first - 1, main_container.stop
    )
    block_counts = Counter(block.container for block in blocks)
    return [
        (
            cues & ~main_cues,
            cues & main_cues,
            _TAG_TO_GROUP.get(tag, 0),
            _TAG_TO_GROUP.get(blocks[container.first].tag, 0),
            len(text),
            link_density,
            block_counts[container],
            scores[container] / (scores[main_container] or 1),
            (container is blocks[index - 1].container)
            + 2 * bool((cues ^ blocks[index - 1].cues) & BOILERPLATE_MASK),
            (index >= main_range.start) + (index >= main_range.stop),
            main_has_title,
            container is main_container,
            container.parent is main_container,
            index in parent_range,
            index in title_range,
            index == main_range.start - 1,
            container.first == 0 and container.stop < len(blocks),
            container.first > 0 and container.stop == len(blocks),
            bool(main_cues & ~cues),
            main_is_boilerplate,
            bool(title_range),
            text[-1] in _SENTENCE_ENDS,
            len(text) < _SHORT_BLOCK and bool(_BOILERPLATE_PHRASE.search(text.lower())),
        )
        for index, (text, link_density, tag, cues, container) in enumerate(blocks)
    ]


def build_feature_chains(pages: Sequence[list[Block]]) -> Chains:
    """Build one sequence of binary feature vectors per page."""
    rows = np.array(
        [row for blocks in pages if blocks for row in _extract_block_features(blocks)],
        float,
    ).reshape(-1, _N_TRAITS)
    (
        own_cues,
        shared_cues,
        tag,
        first_tag,
        length,
        link_density,
        block_count,
        score,
        *remaining,
    ) = rows.T[:, :, None]
    transition_type, position, main_has_title, *flags = remaining
    own_cues = own_cues.astype(int)
    shared_cues = shared_cues.astype(int)
    masks = [*CUE_BITS.values(), BOILERPLATE_MASK]
    own_cues |= own_cues >> len(CUE_BITS)
    in_article = (own_cues | shared_cues) & _ARTICLE_CUES > 0
    is_heading = tag == [_TAG_TO_GROUP["h1"], _TAG_TO_GROUP["h2"]]
    position_features = (
        np.hstack([position == range(3), score >= (0.1, 0.3), *flags]) > 0
    )
    features = [
        own_cues & masks > 0,
        shared_cues & masks > 0,
        tag == range(len(_TAG_GROUPS)),
        first_tag == range(len(_TAG_GROUPS)),
        length >= _LENGTH_BIN_EDGES,
        link_density >= _LINK_DENSITY_BIN_EDGES,
        block_count >= (2, 4, 7),
        # The main container is more reliable when it has the title, so learn separate position weights for that case.
        position_features,
        position_features & (main_has_title > 0),
        in_article & (own_cues & BOILERPLATE_MASK == 0),
        in_article & (own_cues & BOILERPLATE_MASK & ~CUE_BITS["header"] > 0),
        ~in_article & (shared_cues & BOILERPLATE_MASK > 0),
        in_article & is_heading,
        in_article & is_heading & (own_cues & BOILERPLATE_MASK == CUE_BITS["header"]),
        (position == 1)
        & (main_has_title > 0)
        & ((own_cues | shared_cues) & BOILERPLATE_MASK == 0)
        & (link_density < 0.7),
    ]
    return Chains(
        np.hstack(features), transition_type.ravel().astype(int), list(map(len, pages))
    )


def label_by_text(html: str, main_text: str) -> LabelledBlocks:
    """Label a page's blocks by aligning them with its ground-truth main text."""
    blocks = leaf_blocks(html)
    labels = [False] * len(blocks)
    matcher = SequenceMatcher(
        None,
        [block.text for block in blocks],
        main_text.split(BLOCK_SEPARATOR),
        autojunk=False,
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return blocks, labels


def label_by_markup(html: str) -> LabelledBlocks:
    """Derive block labels from the page's ``article`` element. Return empty lists if there is none."""

    def is_main(block: Block) -> bool:
        allowed_cues = CUE_BITS["header"] if block.tag in ("h1", "h2") else 0
        return (
            block.cues & (CUE_BITS["article"] | BOILERPLATE_MASK) & ~allowed_cues
            == CUE_BITS["article"]
        )

    blocks = leaf_blocks(html)
    labels = list(map(is_main, blocks))
    return (blocks, labels) if any(labels) else ([], [])


def train_extractor(
    examples: Sequence[LabelledBlocks], n_synthetic_pages: int = 1000
) -> Crf:
    """Train the CRF on labelled examples plus ``n_synthetic_pages`` generated pages with common layouts."""
    pages, labels = zip(
        *examples,
        *(
            label_by_text(*generate_synthetic_page(seed))
            for seed in range(n_synthetic_pages)
        ),
    )
    return Crf.fit(
        build_feature_chains(pages),
        np.concatenate(labels).astype(int),
        n_labels=2,
        n_links=_N_LINK_KINDS,
    )


def fit_extractor(
    pages: DataFrame,
    max_pages: int = 300,
    max_page_bytes: int = 300_000,
    html_column: str = "html",
    label_column: str | None = None,
) -> Crf:
    """Train on synthetic pages and a deterministic sample of at most ``max_pages`` input pages.

    ``label_column`` holds each page's ground-truth main text. If omitted, labels are derived from the
    markup. Rows with a null page or label, and pages over ``max_page_bytes``, are skipped. If no rows
    remain, the model is trained on synthetic pages only.
    """
    columns = [html_column, *filter(None, [label_column])]
    valid_pages = (
        pages.select(*columns)
        .dropna()
        .filter(F.octet_length(html_column) <= max_page_bytes)
    )
    valid_pages = valid_pages.select(
        *(sanitize_text(name).alias(name) for name in columns)
    )
    sample_key = hash_to_unit_interval(html_column) * pages.count()
    sample = bounded_sample(
        valid_pages.filter(sample_key < max_pages).distinct(), sample_key, max_pages
    )
    label_page = label_by_text if label_column else label_by_markup
    return train_extractor([label_page(*row.values()) for row in sample.to_pylist()])


def extract(pages: Sequence[str], model: Crf) -> list[str]:
    page_blocks = list(map(leaf_blocks, pages))
    is_main = iter(model.viterbi(build_feature_chains(page_blocks)).tolist())
    return [
        BLOCK_SEPARATOR.join([block.text for block in blocks if next(is_main)])
        for blocks in page_blocks
    ]


def main_text(html: Column | str, model: Crf) -> Column:
    """Extract the main text from a page of any length, as blocks in document order separated by blank lines.

    HTML entities are decoded, and whitespace within a block, including line breaks, is collapsed to
    one space. Null or empty pages, and pages with no main content, return an empty string. A block is
    excluded if both labels are equally likely. Each row's result depends only on its own HTML.
    """
    return map_texts(
        html,
        lambda pages: pa.array(extract(pages.to_pylist(), model), pa.string()),
        "string",
    )
