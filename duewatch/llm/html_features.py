"""Extract markup, text and layout features for each block of a page."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

from duewatch.llm.html_blocks import CONTENT_PARTS, Block

# Prose score multipliers: the decay per ancestor level and the boost for the headline's container.
_NESTING_DECAY = 0.45
_UNDER_HEADLINE = 4
# A heading with at most this many characters under it may just be the site name.
_MAX_TAGLINE_LENGTH = 100


def extract_block_features(page: Sequence[Block]) -> Iterator[list[str]]:
    """Yield the feature names for each block.

    Link density and length mean different things inside a marked-up article and on a page with no
    content markup, so those features are crossed with the block's context.
    """
    layout = _Layout(page)
    for index, block in enumerate(page):
        element, text = block.element, block.text
        parts, is_marked = (
            sorted(element.parts - layout.neutral),
            layout.marking in element.parts,
        )
        context = f"{layout.marking} {is_marked}"
        if parts:
            context = (
                f"title {context}"
                if parts == ["header"] and _is_headline(block)
                else "named"
            )
        length_bin = len(text).bit_length() // 2
        link_bin = -(-4 * block.linked // len(text))
        in_densest = element.containers[0] == layout.densest
        text_features = [
            f"links {link_bin} {in_densest}",
            f"length {length_bin} {link_bin > 2}",
        ]
        # Position is irrelevant for blocks that are marked up as content.
        position_features = [] if is_marked else layout.place_of(index)
        yield [
            "bias",
            context,
            f"block {element.block_tag}",
            f"sentence {text[-1] in '.!?。'}",
            f"copyright {'©' in text}",
            *(f"under {tag}" for tag in sorted(element.tags)),
            *(f"part {part}" for part in parts),
            *(f"{context} {name}" for name in text_features + position_features),
        ]


class _Layout:
    """The estimated location of a page's article.

    `neutral` holds the parts that don't indicate boilerplate, `marking` is the most specific
    content part in the page's markup, and `densest` is the container with the highest prose score.
    """

    def __init__(self, page: Sequence[Block]):
        self.neutral = CONTENT_PARTS | _find_wrapper_parts(page)
        candidates = [block for block in page if block.element.parts <= self.neutral]
        unlinked = (block for block in candidates if block.linked < len(block.text))
        present_parts = {part for block in unlinked for part in block.element.parts}
        self.marking = next(
            (part for part in ("article", "main") if part in present_parts), None
        )

        self._page = page
        self._prose = _score_containers(candidates)
        self._titled = _find_headline_container(candidates, self._prose)
        self._prose[self._titled] *= _UNDER_HEADLINE
        self.densest = max(self._prose, key=self._prose.get)
        indices = [
            i
            for i, block in enumerate(page)
            if self.densest in block.element.containers
        ]
        self._first = min(indices, default=0)
        self._last = max(indices, default=0)

    def place_of(self, index: int) -> list[str]:
        """Return features for a block's position relative to the headline and the main prose."""
        block = self._page[index]
        untitled = self._titled is None
        prose_ratio = self._prose[block.element.containers[0]] / (
            self._prose[self.densest] or 1
        )
        distance = max(-3, min(index - self._first, 0)) + min(
            3, max(index - self._last, 0)
        )
        precedes_content = any(
            self.marking in b.element.parts for b in self._page[index + 1 : index + 2]
        )
        return [
            f"prose {int(4 * prose_ratio)} {untitled}",
            f"densest {_depth_in(self.densest, block)} {untitled}",
            f"titled {_depth_in(self._titled, block)} {untitled} {self._titled == 0}",
            f"distance {distance} {block.element.block_tag in ('h1', 'h2')} {untitled}",
            f"headline {_is_headline(block)} {precedes_content}",
        ]


def _is_headline(block: Block) -> bool:
    return block.element.block_tag == "h1"


def _find_headline_leads(blocks: Sequence[Block]) -> Iterator[tuple[Block, Block]]:
    """Yield (headline, next block) pairs where the next block is less than half link text."""
    for title, lead in pairwise(blocks):
        if _is_headline(title) and 2 * lead.linked < len(lead.text):
            yield title, lead


def _find_wrapper_parts(page: Sequence[Block]) -> set[str]:
    """Return the parts that contain a headline and most of the text, such as a page-wide form."""
    enclosing = {
        p
        for title, lead in _find_headline_leads(page)
        for p in title.element.parts & lead.element.parts
    }
    total_chars = sum(len(block.text) for block in page)
    return {
        part
        for part in enclosing - {"header"}
        if sum(len(block.text) for block in page if part in block.element.parts)
        > 0.75 * total_chars
    }


def _score_containers(blocks: Sequence[Block]) -> Counter:
    """Score containers by their non-link, non-headline characters, decayed by nesting depth."""
    scores = Counter()
    for block in blocks:
        if not _is_headline(block):
            for depth, container in enumerate(block.element.containers):
                scores[container] += _NESTING_DECAY**depth * (
                    len(block.text) - block.linked
                )
    return scores


def _find_headline_container(blocks: Sequence[Block], scores: Counter) -> int | None:
    """Return the highest-scoring container shared by a headline and its lead block, if any."""
    shared = [
        next(
            (c for c in title.element.containers if c in lead.element.containers), None
        )
        for title, lead in _find_headline_leads(blocks)
    ]
    return max(
        (c for c in shared if scores[c] > _MAX_TAGLINE_LENGTH),
        key=scores.get,
        default=None,
    )


def _depth_in(container: int | None, block: Block) -> int | None:
    ancestors = block.element.containers
    return ancestors.index(container) if container in ancestors else None
