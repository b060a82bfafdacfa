"""Feature extraction for the main-text model: per-block features and transition types between adjacent blocks."""

import re
from collections import Counter
from functools import lru_cache

from tallyhouse.llm.crf import Chain
from tallyhouse.llm.html_blocks import Block, Element, Page

# Keywords found in tags, classes, ids and roles, grouped by the page region they indicate.
CUE_WORDS = {
    "content": "article articlebody content entry main post prose story",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar topnav",
    "header": "brand branding header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply respond responses thread",
    "meta": "author bio byline meta share sharing social tags",
}
# Phrases that are typical of boilerplate in English, German, French and Spanish.
BOILERPLATE_PHRASES = re.compile(
    r"©|copyright|all rights reserved|cookie|privacy|subscribe|newsletter|sign (?:in|up)|log in|read more|share this"
    r"|advertisement|sponsored|comment|reply|related|kommentar|anzeige|datenschutz|publicité|comentario|publicidad"
)
TEXT_CONTAINER_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
STRUCTURAL_TAGS = frozenset(
    "article aside blockquote dl figure footer form header main nav ol small table ul".split()
)
SECTION_TAGS = ("div", "section")
NON_CONTENT_TAGS = ("aside", "footer", "nav")
N_TRANSITION_TYPES = 6

_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NO_CUES: frozenset[str] = frozenset()


@lru_cache(maxsize=4096)
def cues(tag: str, names: str) -> frozenset[str]:
    """Return the page regions indicated by an element's tag and names. Any other cue overrides ``content``."""
    matches = {
        _CUE_BY_WORD[word]
        for word in (tag, *map(str.lower, _NAME_PART.findall(names)))
        if word in _CUE_BY_WORD
    }
    return frozenset(matches - {"content"} or matches)


def build_feature_chain(page: Page) -> Chain:
    """Build CRF features from each block's text, ancestors and position relative to the content root.

    The content root is the element with the densest prose. Only ancestors below a block's lowest common ancestor with
    that root contribute features, so a page-wide wrapper has no effect regardless of its name. A block's *height* is
    the number of levels from the content root up to that common ancestor.
    """
    headline = _find_headline(page)
    root_path = [_find_content_root(page, headline)]
    while root_path[-1].parent:
        root_path.append(root_path[-1].parent)
    positions = _places(page, root_path)
    cue_heights = (
        height
        for height, element in enumerate(root_path)
        if "content" in cues(element.tag, element.names)
    )
    title_height = headline and positions[headline.element.number][0]
    content_height = next(cue_heights, None)
    prose_parents = {
        block.element.box.parent for block in page.blocks if block.link_share < 0.5
    }

    features = []
    transitions = []
    after_title = False
    previous = None
    for block in page.blocks:
        height, ancestry = positions[block.element.number]
        tag = block.element.box.tag
        size = min(len(block.text).bit_length(), 10)
        side = (
            "in"
            if not height
            else "before" if block.element.number < root_path[0].number else "after"
        )
        features.append(
            [
                *(_outside_content_features(ancestry) if height else ancestry),
                *_text_features(block),
                f"{side} {min(height, 3)}",
                f"{side} tag={tag}",
                f"{side} size={size}",
                f"among prose={block.element.box.parent in prose_parents}",
                f"{side} links={round(2 * block.link_share)}",
                f"{side} after title={'itself' if block is headline else after_title}",
                f"{side} with title={None if title_height is None else height <= title_height}",
                f"in content={None if content_height is None else height <= content_height}",
            ]
        )
        transitions.append(
            _tree_distance(previous.element.box, block.element.box) if previous else 0
        )
        after_title = after_title or block is headline
        previous = block
    return Chain(features, transitions)


def _places(page: Page, root_path: list[Element]) -> list[tuple[int, frozenset[str]]]:
    """Return each element's height and ancestry features.

    The ``twin`` feature marks an element with the same tag and names as its sibling on ``root_path``, which is
    typical of an article's sections.
    """
    heights = {element: height for height, element in enumerate(root_path)}
    sibling_counts = Counter(
        (element.parent, element.tag, element.names) for element in page.elements
    )
    section_keys = {
        (node.parent, node.tag, node.names)
        for node in root_path[:2]
        if node.tag in SECTION_TAGS
    }
    positions = []
    for element in page.elements:
        if element in heights:
            positions.append((heights[element], _NO_CUES))
        else:
            (height, ancestry), key = positions[element.parent.number], (
                element.parent,
                element.tag,
                element.names,
            )
            ancestry = _extend_ancestry(
                ancestry, element.tag, element.names, sibling_counts[key] > 1
            )
            positions.append(
                (height, ancestry | {"twin"} if key in section_keys else ancestry)
            )
    return positions


@lru_cache(maxsize=4096)
def _extend_ancestry(
    ancestry: frozenset[str], tag: str, names: str, repeats: bool
) -> frozenset[str]:
    features = {f"cue={cue}" for cue in cues(tag, names)}
    if features - {"cue=content", "cue=header"}:
        features.add("cued")
    if tag in STRUCTURAL_TAGS:
        features.add(f"under={tag}")
    if repeats and tag in ("article", "div"):
        features.add("repeated")
    return ancestry | features


@lru_cache(maxsize=4096)
def _outside_content_features(ancestry: frozenset[str]) -> tuple[str, ...]:
    """Prefix position-dependent ancestry features with ``outside``.

    Most cues mean the same anywhere, but headers, lists and tables play a different role outside the content root.
    """
    return tuple(
        name if name.startswith("cue") and name != "cue=header" else f"outside {name}"
        for name in ancestry
    )


def _text_features(block: Block) -> list[str]:
    text = block.text
    indicators = {
        "bias": True,
        "sentence": text[-1] in ".!?。",
        "separators": " | " in text or " · " in text or " » " in text,
        "copyright": "©" in text[:20],
        "stock": len(text) < 200 and BOILERPLATE_PHRASES.search(text.lower()),
    }
    return [name for name, is_active in indicators.items() if is_active]


def _find_headline(page: Page) -> Block | None:
    """Return the longest block that is an ``h1`` or matches at least half of the page title.

    The site name can meet either condition too, but is usually shorter.
    """

    def ranking_key(block: Block) -> tuple[int, bool, float]:
        return len(block.text), block.element.box.tag == "h1", -block.link_share

    def is_candidate(block: Block) -> bool:
        return block.element.box.tag == "h1" or (
            2 * len(block.text) >= len(page.title) and block.text in page.title
        )

    return max(filter(is_candidate, page.blocks), key=ranking_key, default=None)


def _find_content_root(page: Page, headline: Block | None) -> Element:
    """Return the element with the most non-link text directly below it, boosting text just after the headline.

    Text under a boilerplate cue is down-weighted, unless that element contains the headline and isn't a page header.
    """
    headline_ancestors, element = set(), headline and headline.element
    while element:
        headline_ancestors.add(element)
        element = element.parent
    inherited_cues = [_NO_CUES]
    for element in page.elements[1:]:
        element_cues = cues(element.tag, element.names)
        parent_cues = inherited_cues[element.parent.number]
        element_cues &= (
            {"content", "header"} if element in headline_ancestors else element_cues
        )
        inherited_cues.append(
            parent_cues | element_cues if element_cues else parent_cues
        )
    containers = {
        element.parent.box for element in page.elements[1:] if element.box is element
    }
    n_blocks = Counter(block.element.box for block in page.blocks)
    scores = Counter()
    boost = 1
    for block in page.blocks:
        box = block.element.box
        block_cues = inherited_cues[block.element.number]
        weight = (2 if "content" in block_cues else 1) * 0.02 ** len(
            block_cues - {"content"}
        )
        block_score = (
            boost * weight * len(block.text) ** 0.5 * (1.05 - block.link_share)
        )
        boost = 10 if block is headline else 1 + 0.75 * (boost - 1)
        if (
            box.parent
            and n_blocks[box] == 1
            and box not in containers
            and "content" not in cues(box.tag, box.names)
        ):
            box = box.parent.box
        while box.tag in TEXT_CONTAINER_TAGS:
            box = box.parent.box
        scores[box] += block_score
    content_root = element = max(scores, key=scores.get, default=page.elements[0])
    while element:
        content_root, element = (
            element.parent if element.tag in NON_CONTENT_TAGS else content_root
        ), element.parent
    return content_root


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < N_TRANSITION_TYPES - 1:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
