"""Extract the main text of web pages with two-pass, rule-based block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by stop-word density, length and link density. The second resolves
undecided blocks using their nearest classified neighbours. Markup narrows the candidates and adjusts the rules: marked
menus, adverts and comments are excluded, and inside the article element only link density marks a block as boilerplate.
If the markup does not identify the article, the element containing both the title and the body text is used.
"""

from collections import defaultdict
from collections.abc import Iterable
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoptally.llm.corpus import text_or_empty
from shoptally.llm.html_blocks import HEADING_TAGS, Block, Region, split_blocks
from shoptally.llm.tasks import apply_text_udf

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and any are as at be because been but by can could did do for from had has have he her
    his how i if in into is it its more my no not of on one or our out over she so some than that the their them then
    there these they this to up was we were what when which while who will with would you your
    aber als am an auch auf aus bei bis das dass dem den der des die doch durch ein eine einem einen einer er es für
    hat ich im in ist mit nach nicht noch nur oder sich sie sind so um und vom von vor war wie wir wird zu zum zur
    à au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur mais ne nous on ont ou par
    pas plus pour que qui sa se ses son sont sur un une vous
    al como con de del el en era es esta este fue ha la las le lo los más no o para pero por que se si sin sobre son
    su sus un una y ya
    """.split())

# Maximum weight multiplier for sibling paragraphs. An isolated paragraph may just be a comment or a notice.
_RUN_BONUS = 3


class BlockRules(NamedTuple):
    """Block classification thresholds.

    Lengths are in characters. Stop-word density is a fraction of words; link density is a fraction of characters.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.35
    max_article_link_density: float = 0.75
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    GOOD = "prose"
    BAD = "boilerplate"
    NEAR_GOOD = "undecided, and kept next to one good block"
    SHORT = "undecided, and kept between two good blocks"


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the article blocks of ``html``, one per line in page order. Requires no shuffle.

    Null or empty pages, and pages without an article, yield an empty string. Pages are parsed in full regardless of
    length or malformed markup. All rows, including duplicates, and all other columns are preserved. An existing
    ``text`` column is replaced.
    """
    text = apply_text_udf(
        lambda html: main_text(html.decode(errors="replace"), rules),
        text_or_empty("html"),
        "string",
    )
    return pages.drop("text").withColumn("text", text)


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = split_blocks(html)
    labels = [_classify_block(block, rules) for block in blocks]
    article_indices = _find_article_by_markup(
        blocks, labels, rules
    ) or _find_title_container(blocks, labels, rules)
    indices, is_article = (
        (article_indices, True)
        if article_indices
        else _find_prose_container(blocks, labels)
    )
    labels = [
        _reclassify_in_article(blocks[i], labels[i], rules) if is_article else labels[i]
        for i in indices
    ]
    content = _filter_by_context(
        [blocks[i] for i in indices],
        labels,
        edge=Label.GOOD if is_article else Label.BAD,
    )
    return "\n".join(block.text for block in content)


def _classify_block(block: Block, rules: BlockRules) -> Label:
    if block.link_density > rules.max_link_density or "©" in block.text:
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.SHORT
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return Label.GOOD
    if stop_density >= rules.low_stop_density:
        return Label.NEAR_GOOD
    return Label.BAD if len(block.text) >= rules.long_length else Label.SHORT


def _reclassify_in_article(block: Block, label: Label, rules: BlockRules) -> Label:
    """Tables, listings and other languages lack stop words, yet belong to the article that they stand in."""
    if block.link_density > rules.max_article_link_density and block.tag != "h1":
        return Label.BAD
    return Label.GOOD if label is Label.GOOD else Label.NEAR_GOOD


def _find_article_by_markup(
    blocks: list[Block], labels: list[Label], rules: BlockRules
) -> list[int]:
    """Return the indices of blocks marked up as the article, unless both the title and the prose are elsewhere."""
    for region in (Region.ARTICLE, Region.MAIN):
        indices = [i for i, block in enumerate(blocks) if block.region >= region]
        if any(blocks[i].tag == "h1" for i in indices):
            if region is Region.ARTICLE:
                return _drop_teasers(indices, blocks)
            container = _find_title_container(
                [blocks[i] for i in indices], [labels[i] for i in indices], rules
            )
            return [indices[i] for i in container] or indices
        if indices and (
            Label.GOOD not in labels or any(labels[i] is Label.GOOD for i in indices)
        ):
            return _find_preceding_title(indices[0], blocks, labels) + indices
    return []


def _drop_teasers(indices: list[int], blocks: list[Block]) -> list[int]:
    """If an article has both a title and body text, drop the articles that don't as teasers or comments."""
    titled_articles = {blocks[i].article for i in indices if blocks[i].tag == "h1"}
    full_articles = titled_articles & {
        blocks[i].article for i in indices if blocks[i].tag != "h1"
    } - {0}
    return [
        i
        for i in indices
        if not full_articles
        or not blocks[i].article
        or blocks[i].article in full_articles
    ]


def _find_title_container(
    blocks: list[Block], labels: list[Label], rules: BlockRules
) -> range:
    """Return the block range of the smallest element containing the title and at least one other block.

    The range is empty if the element mixes menus with nested text, or if the prose continues outside it. An element
    containing every block may be a page wrapper, so it qualifies only if it consists solely of a title and paragraphs.
    """
    is_text = [block.link_density <= rules.max_link_density for block in blocks]
    weights = [
        len(block.text) if is_plain and block.tag != "h1" else 0
        for block, is_plain in zip(blocks, is_text)
    ]
    longest = max(range(len(blocks)), key=weights.__getitem__, default=0)
    titles = _find_preceding_title(longest, blocks, labels) or _find_preceding_title(
        len(blocks) - 1, blocks, labels
    )
    if not titles or not blocks[titles[0]].parent:
        return range(0)
    (title_idx,) = titles
    indices = _find_enclosing_range(blocks, title_idx, title_idx + 1)
    length = sum(weights[i] for i in indices)

    def outweighs(group: list[int]) -> bool:
        weight = sum(weights[i] for i in group if i not in indices)
        return (
            weight > _RUN_BONUS * length
            if len(group) == 1
            else weight * min(len(group), _RUN_BONUS) >= length
        )

    is_flat = all(
        blocks[i].parent == blocks[title_idx].parent for i in indices if is_text[i]
    )
    has_no_menu = all(is_text[i] for i in indices)
    is_valid = (
        (is_flat or has_no_menu)
        if len(indices) < len(blocks)
        else (is_flat and has_no_menu and title_idx == 0)
    )
    return (
        indices
        if length
        and is_valid
        and not any(map(outweighs, _group_prose_blocks(blocks, labels)))
        else range(0)
    )


def _group_prose_blocks(blocks: list[Block], labels: list[Label]) -> list[list[int]]:
    """Group the indices of likely prose blocks by parent element."""
    groups = defaultdict(list)
    for i, block in enumerate(blocks):
        if labels[i] in (Label.GOOD, Label.NEAR_GOOD):
            groups[block.parent].append(i)
    return list(groups.values())


def _find_enclosing_range(blocks: list[Block], first: int, last: int) -> range:
    """Return the block range of the lowest common ancestor of two distinct blocks."""
    depth = min(block.shared_depth for block in blocks[first + 1 : last + 1])
    boundaries = [i for i, block in enumerate(blocks) if block.shared_depth < depth] + [
        len(blocks)
    ]
    return range(
        max((i for i in boundaries if i <= first), default=0),
        min(i for i in boundaries if i > last),
    )


def _find_prose_container(
    blocks: list[Block], labels: list[Label]
) -> tuple[range, bool]:
    """Return the block range of the smallest element containing the title and main prose, and an is-article flag.

    The element counts as the article if it is the direct parent of those blocks and does not span the whole page.
    """
    groups = _group_prose_blocks(blocks, labels)
    weights = [sum(len(blocks[i].text) for i in group) for group in groups]
    highest = max(weights, default=0)
    core = [
        i
        for group, weight in zip(groups, weights)
        if weight * min(len(group), _RUN_BONUS) >= highest
        for i in group
    ]
    core += _find_preceding_title(min(core, default=0), blocks, labels)
    if len(core) < 2:
        return range(len(blocks)), False

    indices = _find_enclosing_range(blocks, min(core), max(core))
    return (
        indices,
        len(indices) < len(blocks) and len({blocks[i].parent for i in core}) == 1,
    )


def _find_preceding_title(
    end: int, blocks: list[Block], labels: list[Label]
) -> list[int]:
    return [
        i for i in range(end) if blocks[i].tag == "h1" and labels[i] is not Label.BAD
    ][-1:]


def _find_nearest_classified(
    labels: list[Label], scan_order: Iterable[int]
) -> dict[int, int | None]:
    nearest, last_classified = {}, None
    for i in scan_order:
        nearest[i] = last_classified
        if labels[i] in (Label.GOOD, Label.BAD):
            last_classified = i
    return nearest


def _filter_by_context(
    blocks: list[Block], labels: list[Label], edge: Label
) -> list[Block]:
    """Return the ``GOOD`` blocks, plus undecided blocks promoted by their nearest classified neighbours.

    ``edge`` is the label assumed before the first block and after the last.
    """
    before = _find_nearest_classified(labels, range(len(blocks)))
    after = _find_nearest_classified(labels, reversed(range(len(blocks))))

    def should_keep(i: int, block: Block) -> bool:
        if labels[i] in (Label.GOOD, Label.BAD):
            return labels[i] is Label.GOOD
        good_indices = [
            j
            for j in (before[i], after[i])
            if (edge if j is None else labels[j]) is Label.GOOD
        ]
        if block.tag in HEADING_TAGS:
            precedes_bad = (
                after[i] == i + 1 and labels[i + 1] is Label.BAD and block.tag != "h1"
            )
            return not precedes_bad and (
                after[i] in good_indices or (edge is Label.GOOD and bool(good_indices))
            )
        if labels[i] is Label.NEAR_GOOD or len(good_indices) != 1:
            return bool(good_indices)
        # Only one neighbour is GOOD, so keep the block only if it has the same parent and tag as that neighbour.
        return (blocks[good_indices[0]].parent, blocks[good_indices[0]].tag) == (
            block.parent,
            block.tag,
        )

    return [block for i, block in enumerate(blocks) if should_keep(i, block)]
