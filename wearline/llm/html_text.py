"""Extract the main text of web pages with two-pass, rule-based block classification (based on Pomikálek, 2011)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.html_blocks import (
    HEADING_TAGS,
    IN_ARTICLE,
    IN_MAIN,
    Block,
    parse_blocks,
)
from wearline.llm.stop_words import STOP_WORDS
from wearline.llm.texts import make_text_udf

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters. Stop-word density is a fraction of a block's words, and link density of its characters.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.4
    stop_words: frozenset[str] = STOP_WORDS


def classify(block: Block, rules: BlockRules, marked: bool = False) -> str:
    """First pass: classify a block independently of its neighbours.

    `marked` means that the markup identifies the block as main content. In that case, a low stop-word density leaves it
    undecided instead of rejecting it.
    """
    length = len(block.text)
    if block.element.furniture or block.link_chars > rules.max_link_density * length:
        return BAD
    if length < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and length >= rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density or marked:
        return NEAR_GOOD
    may_lack_stop_words = block.element.tag in HEADING_TAGS or (
        length < rules.long_length and block.text[-1] in ".?!"
    )
    return SHORT if may_lack_stop_words else BAD


def find_main_content_blocks(
    blocks: Sequence[Block], rules: BlockRules
) -> Sequence[Block] | None:
    """Return the blocks that the markup identifies as main content, or None if it identifies none.

    Tries the article element, then the main element, accepting one that has a good block or over a fifth of the
    candidate (non-bad) text. Falls back to the headline's smallest block-level ancestor that holds most of that text,
    unless it spans the whole page.
    """
    labels = [classify(block, rules, marked=True) for block in blocks]
    lengths = [len(block.text) * (label != BAD) for block, label in zip(blocks, labels)]
    prefix_sums = [0, *accumulate(lengths)]
    for region in (IN_ARTICLE, IN_MAIN):
        region_indices = [
            i for i, block in enumerate(blocks) if block.element.region >= region
        ]
        if (
            any(labels[i] == GOOD for i in region_indices)
            or 5 * sum(lengths[i] for i in region_indices) > prefix_sums[-1]
        ):
            return [blocks[i] for i in region_indices]
    headlines = (
        block
        for block, label in zip(blocks, labels)
        if block.element.tag == "h1" and label != BAD
    )
    ancestor = next((headline.element.box for headline in headlines), None)
    while (
        ancestor
        and ancestor.end is not None
        and ancestor.end - ancestor.start < len(blocks)
    ):
        if (
            2 * (prefix_sums[ancestor.end] - prefix_sums[ancestor.start])
            > prefix_sums[-1]
        ):
            return blocks[ancestor.start : ancestor.end]
        ancestor = ancestor.box
    return None


def _nearest_classified_blocks(labels: Sequence[str], order: range) -> list[int | None]:
    """Return, for each block, the index of the nearest good or bad block that precedes it in `order`, if any."""
    nearest = [None] * len(labels)
    last_classified = None
    for i in order:
        nearest[i] = last_classified
        if labels[i] in (GOOD, BAD):
            last_classified = i
    return nearest


def classify_by_neighbours(
    blocks: Sequence[Block], labels: Sequence[str], undecided_label: str, marked: bool
) -> list[str]:
    """Second pass: reclassify the blocks labelled `undecided_label` using their nearest good or bad neighbours.

    If both neighbours have the same label, the block takes it. Otherwise the block is good if it is near good, is in
    marked content, is a sibling of the good neighbour, or is a heading that precedes it. The boundaries of marked
    content count as good neighbours, and those of a whole page as bad ones.
    """
    indices = range(len(labels))
    preceding = _nearest_classified_blocks(labels, indices)
    following = _nearest_classified_blocks(labels, indices[::-1])

    def is_good(neighbour: int | None) -> bool:
        return marked if neighbour is None else labels[neighbour] == GOOD

    def resolve_label(index: int) -> str:
        good_neighbours = [
            neighbour
            for neighbour in (preceding[index], following[index])
            if is_good(neighbour)
        ]
        if len(good_neighbours) != 1 or marked or undecided_label == NEAR_GOOD:
            return GOOD if good_neighbours else BAD
        element = blocks[index].element
        is_sibling = (
            element.box is blocks[good_neighbours[0]].element.box
            and element.tag != "div"
        )
        return (
            GOOD
            if is_sibling
            or (element.tag in HEADING_TAGS and good_neighbours[0] > index)
            else BAD
        )

    return [
        resolve_label(i) if label == undecided_label else label
        for i, label in enumerate(labels)
    ]


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's good blocks, one block per line."""
    blocks = parse_blocks(html)
    main_content = find_main_content_blocks(blocks, rules)
    if marked := main_content is not None:
        # Drop boilerplate inside the article, such as adverts or forms, so it does not affect adjacent paragraphs.
        blocks = [block for block in main_content if not block.element.furniture]
    labels = [classify(block, rules, marked) for block in blocks]
    if GOOD not in labels and NEAR_GOOD in labels:
        _, longest_idx = max(
            (len(blocks[i].text), i)
            for i, label in enumerate(labels)
            if label == NEAR_GOOD
        )
        labels[longest_idx] = GOOD
    for undecided_label in (NEAR_GOOD, SHORT):
        labels = classify_by_neighbours(blocks, labels, undecided_label, marked)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the `html` column with the page's main text (`text`) and its length in code points (`n_chars`).

    Pages are processed without a shuffle and are never truncated. A null or empty page, or one without main content,
    produces an empty text. Each input row produces one output row, including duplicates. Other columns pass through;
    existing text or n_chars columns are overwritten.
    """
    extract_udf = make_text_udf(
        lambda batch: pa.array(
            [extract_page_text(html, rules) for html in batch.to_pylist()]
        ),
        "string",
    )
    return (
        pages.withColumn("text", extract_udf("html"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop("html")
    )
