"""Extract named features for each block of a page, and DOM-based transition types for adjacent blocks."""

import re
from dataclasses import dataclass
from functools import cached_property

from tallyfold.llm.html.blocks import Block, Element

NUM_TRANSITION_TYPES = 3
_SIBLINGS, _SAME_ZONES, _APART = range(NUM_TRANSITION_TYPES)

# Keywords in tags, classes, ids and roles that commonly identify page zones. If several match, the first zone wins.
_ZONE_KEYWORDS = {
    "comments": "comment comments commentlist reply replies discussion disqus respond responses reviews",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog overlay disclaimer paywall",
    "form": "form newsletter subscribe signup login search button label",
    "extras": "share sharing social related recommended tags pagination pager byline meta toolbar teaser",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs topbar skip",
    "sidebar": "aside sidebar side widget widgets rail complementary",
    "footer": "footer foot colophon contentinfo copyright legal bottom",
    "header": "header masthead banner logo",
    "article": "article post entry story prose",
    "main": "main content",
}
_RANKED_ZONES = {
    word: (rank, zone)
    for rank, (zone, words) in enumerate(_ZONE_KEYWORDS.items())
    for word in words.split()
}
_CONTENT_ZONES = frozenset({"article", "main"})
# Ancestor tags that indicate a block's purpose.
_FEATURE_TAGS = frozenset(
    "a article aside blockquote button dl figure footer form header main nav ol pre section small table ul".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-comments" or "tag-ads" describe an element but do not identify its zone.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _classify_zone(element: Element) -> str | None:
    names = element.tag
    for attribute, value in element.attributes:
        if (
            attribute == "hidden"
            or attribute == "style"
            and _INVISIBLE.search(value or "")
        ):
            return "hidden"
        if value and attribute in ("class", "id", "role", "itemprop"):
            names += " " + _MODIFIER.sub("", value)
    matches = [
        _RANKED_ZONES[word]
        for word in map(str.lower, _NAME_WORD.findall(names))
        if word in _RANKED_ZONES
    ]
    return min(matches)[1] if matches and element.tag not in ("html", "body") else None


@dataclass(frozen=True)
class _Ancestry:
    """The feature tags and zones on the path from an element to the root, and the nearest of those zones."""

    tags: frozenset[str] = frozenset()
    zones: frozenset[str] = frozenset()
    nearest: str = "none"

    def below(self, tag: str, zone: str | None) -> "_Ancestry":
        if zone is None and (tag not in _FEATURE_TAGS or tag in self.tags):
            return self
        return _Ancestry(
            self.tags | ({tag} & _FEATURE_TAGS),
            self.zones | ({zone} - {None}),
            zone or self.nearest,
        )

    @cached_property
    def region(self) -> str:
        """The region implied by the markup: ``furniture`` (boilerplate), ``article``, ``main`` or ``unmarked``."""
        return (
            "furniture"
            if self.zones - _CONTENT_ZONES
            else min(self.zones, default="unmarked")
        )

    @cached_property
    def features(self) -> list[str]:
        path_features = [
            *(f"ancestor={tag}" for tag in self.tags),
            *(f"zone={zone}" for zone in self.zones),
        ]
        return [
            f"region={self.region}",
            f"nearest={self.nearest}",
            *sorted(path_features),
        ]


def _compute_ancestries(
    elements: list[Element], text_sizes: list[float], h1_counts: list[int]
) -> list[_Ancestry]:
    """Compute the ancestry of each element.

    Regardless of its zone keywords, an element is not boilerplate if it contains both an ``h1`` and most of the
    text, or if it contains the largest of the page's ``main`` elements and ``article`` elements with an ``h1``.
    """
    content_roots = [
        i
        for i, node in enumerate(elements)
        if node.tag == "main" or node.tag == "article" and h1_counts[i]
    ]
    wrappers = set()
    current = max(content_roots, key=text_sizes.__getitem__, default=0)
    while current:
        wrappers.add(current)
        current = elements[current].parent

    ancestries = [_Ancestry()]
    for i, element in enumerate(elements[1:], 1):
        zone = _classify_zone(element)
        if zone not in _CONTENT_ZONES and (
            i in wrappers or h1_counts[i] and text_sizes[i] > 0.8 * text_sizes[0]
        ):
            zone = element.tag if element.tag in _CONTENT_ZONES else None
        ancestries.append(ancestries[element.parent].below(element.tag, zone))
    return ancestries


def _subtree_totals(
    elements: list[Element], values: list[tuple[int, float]]
) -> list[float]:
    totals = [0.0] * len(elements)
    for index, value in values:
        totals[index] += value
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _subtree_range(elements: list[Element], root: int) -> range:
    """Return the index range of an element and its descendants."""
    return range(
        root,
        next(
            (i for i in range(root + 1, len(elements)) if elements[i].parent < root),
            len(elements),
        ),
    )


def extract_block_features(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and its transition type from the previous block."""
    containers = [elements[elements[block.element].box] for block in blocks]
    non_link_sizes = [
        (block.element, len(block.text) * (1 - block.link_share)) for block in blocks
    ]
    h1_indexes = [i for i, container in enumerate(containers) if container.tag == "h1"]
    text_sizes = _subtree_totals(elements, non_link_sizes)
    ancestries = _compute_ancestries(
        elements,
        text_sizes,
        _subtree_totals(elements, [(blocks[i].element, 1) for i in h1_indexes]),
    )
    block_ancestries = [ancestries[block.element] for block in blocks]

    child_text_sizes = [0.0] * len(elements)
    for container, ancestry, (_, size) in zip(
        containers, block_ancestries, non_link_sizes, strict=True
    ):
        child_text_sizes[container.parent] += (
            size if ancestry.region != "furniture" else 0
        )
    densest_subtree = _subtree_range(
        elements, child_text_sizes.index(max(child_text_sizes))
    )
    title_index = max(
        h1_indexes,
        key=lambda i: (block_ancestries[i].region != "furniture", non_link_sizes[i][1]),
        default=None,
    )
    title_subtree = (
        range(0)
        if title_index is None
        else _subtree_range(elements, containers[title_index].parent)
    )

    features, transition_types = [], []
    for index, (block, container, ancestry) in enumerate(
        zip(blocks, containers, block_ancestries, strict=True)
    ):
        region = ancestry.region
        length_bin = min(block.text.count(" ").bit_length(), 6)
        link_bin = round(3 * block.link_share)
        relative_position = (
            "none"
            if title_index is None
            else (index > title_index) - (index < title_index)
        )
        features.append(
            [
                *ancestry.features,
                f"tag={container.tag}",
                f"{ancestry.nearest}&tag={container.tag}",
                f"{region}&length={length_bin}",
                f"{region}&links={link_bin}",
                f"{region}&sentence={block.text[-1] in '.!?'}",
                f"{region}&copyright={'©' in block.text}",
                f"{region}&densest={block.element in densest_subtree}&titled={block.element in title_subtree}",
                f"{region}&share={round(4 * text_sizes[container.parent] / (text_sizes[0] or 1))}",
                f"{region}&title={relative_position}",
            ]
        )
        if index == 0 or ancestry.zones != block_ancestries[index - 1].zones:
            transition_types.append(_APART)
        else:
            transition_types.append(
                _SIBLINGS
                if container.parent == containers[index - 1].parent
                else _SAME_ZONES
            )
    return features, transition_types
