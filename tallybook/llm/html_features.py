"""Binary features for a page's leaf blocks, based on ancestors, page position and text properties."""

import re
from bisect import bisect
from collections import Counter
from functools import lru_cache

import numpy as np

from tallybook.llm.html_blocks import Block, Element, Page

# Common keywords in class, id and role attributes, grouped by category.
NAME_CUES = {
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts banner promo"
    " promoted promotion sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus feedback reactions replies reply"
    " respond responses thread",
    "content": "article articlebody body content entry main post prose story text",
    "details": "author byline date dateline meta tags timestamp",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "form": "form login newsletter search signup subscribe subscription",
    "header": "brand branding hdr head header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip"
    " toolbar",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification"
    " overlay paywall popup",
    "sharing": "follow share sharing social",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending"
    " widget widgets",
}
WORD_TO_CUE = {word: cue for cue, words in NAME_CUES.items() for word in words.split()}
# Words indicating that a class name describes an element's state or topic rather than its role.
QUALIFIERS = frozenset("category has no tag with without".split())
# Phrases that identify notices, adverts, forms and comments regardless of markup.
BOILERPLATE_PHRASES = {
    "advert": ("Advertisement", "Buy now", "Promoted", "Sponsored"),
    "comments": ("Comments", "Leave a reply", "Responses"),
    "footer": ("All rights reserved", "Powered by", "Terms of use"),
    "form": ("Log in", "Newsletter", "Sign up", "Subscribe"),
    "notice": ("Cookies", "Enable JavaScript", "Privacy policy"),
}
BOILERPLATE_PATTERN = re.compile(
    "|".join(map("|".join, BOILERPLATE_PHRASES.values())).lower()
)
# Tags that structure text content rather than page layout.
TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
# Score multiplier for a container that starts with, or immediately follows, a title.
TITLE_WEIGHT = 5

ANCESTOR_TAGS = (
    "address article aside blockquote dialog dl figure footer form header main menu nav ol section"
    " table ul".split()
)
BLOCK_FEATURE_TAGS = "dd div dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
LENGTH_BIN_EDGES = (10, 25, 60, 150, 400)
LINK_DENSITY_BIN_EDGES = (0.001, 0.4, 0.9)

FEATURES = (
    "bias",
    *(f"in {tag}" for tag in ANCESTOR_TAGS),
    *(f"is {tag}" for tag in BLOCK_FEATURE_TAGS),
    *(f"named {cue}" for cue in NAME_CUES),
    *(f"length {bin_index}" for bin_index in range(len(LENGTH_BIN_EDGES) + 1)),
    *(f"links {bin_index}" for bin_index in range(len(LINK_DENSITY_BIN_EDGES) + 1)),
    "in article header",
    "in nested article",
    "set apart",
    "outside the article",
    "headline",
    "before headline",
    "in story",
    "in densest container",
    "in story text",
    "in marked story",
    "beside headline",
    "after story text",
    "boxed in story",
    "beside a form",
    "stock phrase outside story text",
    "ends a sentence",
    "has separators",
    "has copyright sign",
)
FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
FEATURE_BYTES = -(-len(FEATURES) // 8)


def _feature_mask(*names: str) -> int:
    return sum(FEATURE_BITS.get(name, 0) for name in set(names))


NAMED_BOILERPLATE_MASK = _feature_mask(
    *(f"named {cue}" for cue in NAME_CUES if cue != "content")
)
BOILERPLATE_MASK = NAMED_BOILERPLATE_MASK | _feature_mask(
    *(
        f"in {tag}"
        for tag in ("aside", "dialog", "footer", "form", "header", "menu", "nav")
    ),
    "in nested article",
)
HEADER_MASK = _feature_mask("in header", "named header")
WRAPPER_MASK = NAMED_BOILERPLATE_MASK | FEATURE_BITS["in form"]


def extract_block_features(page: Page) -> list[int]:
    """Return a bitmask of `FEATURES` for each block."""
    inherited = _inherited_features(page)
    features = [
        inherited[block.element] | _text_features(page, block) for block in page.blocks
    ]
    return [
        bits | position_bits
        for bits, position_bits in zip(features, _position_features(page, features))
    ]


def pack(features: list[int]) -> bytes:
    """Serialize the feature bitmasks of a chain of blocks, using `FEATURE_BYTES` bytes per block."""
    return b"".join([bits.to_bytes(FEATURE_BYTES, "little") for bits in features])


def unpack_features(packed: bytes | np.ndarray) -> np.ndarray:
    """Deserialize packed features into a 0/1 matrix with one row per block."""
    rows = np.frombuffer(packed, np.uint8).reshape(-1, FEATURE_BYTES)
    return np.unpackbits(rows, axis=1, count=len(FEATURES), bitorder="little")


@lru_cache(2**14)
def _element_features(tag: str, names: str) -> int:
    cues = []
    for name in names.split():
        words = [
            word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
        ]
        if not QUALIFIERS.intersection(words):
            cues += [
                f"named {WORD_TO_CUE[word]}" for word in words if word in WORD_TO_CUE
            ]
    return _feature_mask(f"in {tag}", *cues)


def _prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _subtree_totals(page: Page, values: list[float]) -> list[float]:
    """Sum the per-block values over each element's subtree."""
    totals = [0.0] * len(page.elements)
    for block, value in zip(page.blocks, values):
        totals[block.element] += value
    for index in range(len(totals) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return totals


def _get_block_element(page: Page, block: Block) -> Element:
    return page.elements[page.elements[block.element].block]


def _inherited_features(page: Page) -> list[int]:
    """Return each element's features combined with those of its ancestors.

    `WRAPPER_MASK` bits are cleared on wrappers of the main content, so that they do not mark
    their descendants as boilerplate.
    """
    text_lengths = _subtree_totals(page, [_prose(block) for block in page.blocks])
    title_counts = _subtree_totals(
        page, [_get_block_element(page, block).tag == "h1" for block in page.blocks]
    )
    inherited = [0]
    for index, element in enumerate(page.elements[1:], 1):
        own_bits = _element_features(element.tag, element.names)
        parent_bits = inherited[element.parent]
        wraps_content = title_counts[index] and (
            element.tag == "article" or text_lengths[index] > text_lengths[0] / 2
        )
        wraps_page = (
            element.tag == "form" and text_lengths[index] > 0.99 * text_lengths[0]
        )
        if element.tag in ("html", "body", "main") or wraps_content or wraps_page:
            own_bits &= ~WRAPPER_MASK
        if (
            parent_bits
            & (
                FEATURE_BITS["in article"]
                | FEATURE_BITS["in main"]
                | FEATURE_BITS["named content"]
            )
            and own_bits & HEADER_MASK
        ):
            own_bits = own_bits & ~HEADER_MASK | FEATURE_BITS["in article header"]
        if parent_bits & own_bits & FEATURE_BITS["in article"]:
            own_bits |= FEATURE_BITS["in nested article"]
        inherited.append(
            parent_bits
            | own_bits
            | (FEATURE_BITS["set apart"] if own_bits & BOILERPLATE_MASK else 0)
        )
    return inherited


def _text_features(page: Page, block: Block) -> int:
    text = block.text
    return (
        FEATURE_BITS["bias"]
        | FEATURE_BITS.get(f"is {_get_block_element(page, block).tag}", 0)
        | FEATURE_BITS["length 0"] << bisect(LENGTH_BIN_EDGES, len(text))
        | FEATURE_BITS["links 0"] << bisect(LINK_DENSITY_BIN_EDGES, block.link_share)
        | FEATURE_BITS["ends a sentence"] * (text[-1] in ".!?…。")
        | FEATURE_BITS["has separators"] * ("|" in text or "·" in text or "»" in text)
        | FEATURE_BITS["has copyright sign"] * ("©" in text)
    )


def _find_containers(page: Page) -> list[int]:
    """Return the index of each block's container, skipping lists, quotes and unnamed sections."""
    containers = [0]
    for index, element in enumerate(page.elements[1:], 1):
        is_text_structure = element.tag in TEXT_STRUCTURE_TAGS or element.block != index
        is_unnamed_section = element.tag == "section" and not element.names
        containers.append(
            containers[element.parent]
            if is_text_structure or is_unnamed_section
            else index
        )
    return [containers[_get_block_element(page, block).parent] for block in page.blocks]


def _find_main_content(
    page: Page, features: list[int], candidates: list[int], containers: list[int]
) -> tuple[int, int | None]:
    """Return the main container and its headline block, if any, among the `candidates` blocks.

    Containers are scored by non-link text length, boosted by `TITLE_WEIGHT` next to a title.
    """
    titles = [i for i in candidates if features[i] & FEATURE_BITS["is h1"]]
    titled_containers = {
        container for i in titles for container in containers[i : i + 2]
    }
    scores = Counter()
    for i in candidates:
        weight = TITLE_WEIGHT if containers[i] in titled_containers else 1
        is_body_text = not features[i] & FEATURE_BITS["is h1"]
        scores[containers[i]] += weight * is_body_text * _prose(page.blocks[i])
    main_container = max(scores, key=scores.get)
    first_block = next(i for i in candidates if containers[i] == main_container)
    inner_titles = (i for i in titles if containers[i] == main_container)
    return main_container, next(
        inner_titles, max((i for i in titles if i < first_block), default=None)
    )


def _classify_regions(
    page: Page, main_container: int, headline: int | None
) -> list[int]:
    """Return the region feature bits of each element.

    "in story" marks the subtree of the lowest common ancestor of the headline and main container.
    """
    elements = page.elements
    content_root = main_container
    other = main_container if headline is None else page.blocks[headline].element
    while content_root != other:
        content_root, other = (
            min(content_root, other),
            elements[max(content_root, other)].parent,
        )

    regions = [0] * len(elements)
    for element in elements:
        regions[element.parent] |= FEATURE_BITS["beside a form"] * (
            element.tag == "form"
        )
    ancestor = main_container
    while ancestor:
        regions[ancestor], ancestor = 0, elements[ancestor].parent
    regions[0] = 0
    regions[content_root] |= FEATURE_BITS["in story"]
    regions[main_container] |= FEATURE_BITS["in densest container"]
    for index, element in enumerate(elements):
        regions[index] |= regions[element.parent]
    return regions


def _position_features(page: Page, features: list[int]) -> list[int]:
    """Return each block's position features relative to the headline and the main container.

    Both are selected from blocks not flagged as boilerplate ("set apart"), restricted to
    `<article>` or `<main>` if present. A named `<div>` in the main container counts as body text
    only if its `(tag, names)` signature accounts for the most non-link text.
    """
    blocks = page.blocks
    candidates = [
        i for i, bits in enumerate(features) if not bits & FEATURE_BITS["set apart"]
    ]
    landmark_bit = 0
    for bit in (FEATURE_BITS["in main"], FEATURE_BITS["in article"]):
        if landmark_blocks := [i for i in candidates if features[i] & bit]:
            candidates, landmark_bit = landmark_blocks, bit
    if not candidates:
        return [0] * len(blocks)

    containers = _find_containers(page)
    main_container, headline = _find_main_content(
        page, features, candidates, containers
    )
    regions = _classify_regions(page, main_container, headline)
    signatures = [
        (element.tag, element.names)
        for element in (_get_block_element(page, block) for block in blocks)
    ]
    main_blocks = [i for i in candidates if containers[i] == main_container]
    text_lengths = Counter()
    for i in main_blocks:
        text_lengths[signatures[i]] += _prose(blocks[i])
    body_signatures = (max(text_lengths, key=text_lengths.get), ("div", ""))
    body_blocks = {
        i
        for i in main_blocks
        if signatures[i][0] != "div" or signatures[i] in body_signatures
    }

    position_bits = []
    for i, (block, bits) in enumerate(zip(blocks, features)):
        region = regions[block.element]
        outside_body = i not in body_blocks
        is_article_text = (
            bits & (FEATURE_BITS["in article"] | FEATURE_BITS["set apart"])
            == FEATURE_BITS["in article"]
        )
        has_boilerplate_phrase = (
            outside_body and BOILERPLATE_PATTERN.search(block.text.lower()) is not None
        )
        is_inset = outside_body and bool(region & FEATURE_BITS["in densest container"])
        in_headline_container = (
            headline is not None and containers[i] == containers[headline]
        )
        position_bits.append(
            region
            | FEATURE_BITS["in story text"] * (not outside_body)
            | FEATURE_BITS["in marked story"] * is_article_text
            | FEATURE_BITS["outside the article"]
            * (landmark_bit != bits & landmark_bit)
            | FEATURE_BITS["headline"] * (i == headline)
            | FEATURE_BITS["before headline"] * (i < (headline or 0))
            | FEATURE_BITS["beside headline"] * in_headline_container
            | FEATURE_BITS["after story text"]
            * (i > main_blocks[-1] and not (is_inset or is_article_text))
            | FEATURE_BITS["boxed in story"] * is_inset
            | FEATURE_BITS["stock phrase outside story text"] * has_boilerplate_phrase
        )
    return position_bits
