"""Extract ancestor, layout and text features for each block of an HTML page."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from shelfhouse.llm.html_blocks import Block, Element, Page

# Keywords in tags, classes, ids and role attributes that commonly identify each page section.
ROLE_WORDS = {
    "content": "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "header": "banner hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert": "ad ads adv advert advertisement advertising adverts promo sponsor sponsored",
    "form": "button fieldset form login newsletter search signup subscribe",
    "comment": "cmt comment comments discussion feedback reactions replies reply responses",
    "extras": "author byline meta share sharing social tags",
}
# Possible relationships between the elements of two adjacent blocks.
SIBLINGS, COUSINS, APART, OTHER_REGION, OTHER_ROLE = EDGE_KINDS = range(5)

_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_LAYOUT_TAGS = frozenset(
    "article blockquote div figure h1 h2 h3 h4 li main ol p pre section table td ul".split()
)
_MAIN_ROLES = frozenset({"content", "lead"})
# Weight given to text inside repeated items when selecting the main container.
_REPEATED_ITEM_WEIGHT = 0.3
# Matches words in names such as "top-ad2" or "topAd", but not in generated ones such as "f3ad9c".
_NAME_WORD_PATTERN = re.compile(
    r"(?:(?<![A-Za-z0-9])[a-z]++|[A-Z][a-z]++|[A-Z]++)(?![0-9]++[a-z])"
)
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|rights reserved|subscribe|sponsored|advertisement|sign in"
)


@dataclass(frozen=True)
class _ElementContext:
    """Roles and features that blocks inherit from an element and its ancestors."""

    roles: frozenset[str] = frozenset()
    features: frozenset[str] = frozenset()

    @property
    def is_marginal(self) -> bool:
        return not self.roles <= _MAIN_ROLES


class _BlockGroup(NamedTuple):
    """Grouping key for blocks that share a container and tag, such as an article's paragraphs."""

    container: Element | None
    tag: str


def extract_block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and the kind of edge linking it to the previous block.

    The feature vocabulary is fixed at under 200 entries, regardless of the names the page uses.
    """
    sizes = _compute_text_sizes(page)
    contexts = _build_contexts(page, sizes)
    headline = _find_headline(page, contexts)
    listing = _collect_subtrees(page, _find_repeated_items(page, sizes))
    text_weights, block_counts = Counter(), Counter()
    for block in page.blocks:
        if not contexts[block.element].is_marginal:
            weight = _REPEATED_ITEM_WEIGHT if block.element in listing else 1
            text_weights[_get_block_group(block, sizes)] += weight * (
                len(block.text) - block.link_chars
            )
            block_counts[_get_block_group(block, sizes)] += 1
    main_group = max(text_weights, key=text_weights.get, default=_BlockGroup(None, ""))
    total_weight = max(text_weights.total(), 1)
    regions = {
        "heaviest": _collect_subtrees(page, {main_group.container}),
        "headed": _collect_subtrees(
            page, {_find_headline_scope(page, headline, sizes)}
        ),
        "content": {
            e
            for e in page.elements
            if contexts[e].roles and not contexts[e].is_marginal
        },
        "listing": listing,
    }

    block_features = []
    position = "before" if headline else "no"
    for block in page.blocks:
        element, context = block.element, contexts[block.element]
        position = (
            "the" if block is headline else "after" if position == "the" else position
        )
        features = [
            *context.features,
            *_extract_text_features(block, page.title),
            f"headline:{position}",
        ]
        features.append(
            f"tag:{element.tag if element.tag in _LAYOUT_TAGS else 'other'}"
        )
        if context.is_marginal:
            features.append("marginal")
        else:
            group = _get_block_group(block, sizes)
            layout = [
                f"{name}:{element in region}"
                for name, region in regions.items()
                if region
            ]
            layout.append(
                f"weight:{int(4 * text_weights[group] / max(text_weights[main_group], 1))}"
            )
            layout.append(f"share:{int(4 * text_weights[group] / total_weight)}")
            layout.append(f"paragraphs:{min(block_counts[group], 4)}")
            layout.append(f"usual tag:{group.tag == main_group.tag}")
            layout.append(f"beside heaviest:{group.container is main_group.container}")
            # Layout must carry more weight when no element is marked as content.
            features += (
                layout if regions["content"] else (f"unnamed {name}" for name in layout)
            )
        block_features.append(features)

    elements = [block.element for block in page.blocks]
    main_region = regions["headed"] or regions["heaviest"]
    pairs = zip(elements[:1] + elements, elements)
    return block_features, [
        _classify_edge(prev, curr, contexts, main_region) for prev, curr in pairs
    ]


def _extract_text_features(block: Block, title: str) -> list[str]:
    text = block.text
    features = [
        f"length:{min(len(text).bit_length(), 10)}",
        f"links:{1 + 3 * block.link_chars // len(text) if block.link_chars else 0}",
        "end:stop" if text[-1] in '.!?"”。' else "end:open",
    ]
    if title.startswith(text):
        features.append("text:title")
    if len(text) < 200 and _BOILERPLATE_PATTERN.search(text.lower()):
        features.append("text:small print")
    if text.startswith("©"):
        features.append("text:copyright")
    return features


def _compute_text_sizes(page: Page) -> Counter:
    """Count the characters in each element, including its descendants."""
    sizes = Counter()
    for block in page.blocks:
        sizes[block.element] += len(block.text)
    for element in reversed(page.elements[1:]):
        sizes[element.parent] += sizes[element]
    return sizes


def _build_contexts(
    page: Page, sizes: Counter
) -> dict[Element | None, _ElementContext]:
    """Build the inherited context of each element.

    An element that wraps most of the text plus the headline or main section is a page wrapper,
    so a class such as ``has-sidebar`` does not mark it as boilerplate.
    """
    wrappers = {block.element for block in page.blocks if block.element.tag == "h1"}
    for element in reversed(page.elements):
        if element in wrappers or "main" in (element.tag, *element.names.split()):
            wrappers.add(element.parent)

    contexts, cache = {None: _ElementContext()}, {}
    for element in page.elements:
        is_page_wrapper = (
            element in wrappers and 2 * sizes[element] > sizes[page.elements[0]]
        )
        key = contexts[element.parent], element.tag, element.names, is_page_wrapper
        contexts[element] = cache.get(key) or cache.setdefault(
            key, _build_child_context(*key)
        )
    return contexts


def _build_child_context(
    parent: _ElementContext, tag: str, names: str, is_page_wrapper: bool
) -> _ElementContext:
    words = map(str.lower, _NAME_WORD_PATTERN.findall(f"{tag} {names}"))
    roles = {_ROLE_BY_WORD[word] for word in words if word in _ROLE_BY_WORD}
    if tag in ("html", "body"):
        roles.clear()
    if tag in ("article", "main"):
        roles.discard("extras")
    if "header" in roles and "content" in roles | parent.roles:
        roles ^= {"header", "lead"}
    if is_page_wrapper:
        roles &= {"header", *_MAIN_ROLES}
    features = {f"role:{role}" for role in roles} | {
        f"in:{name}" for name in _LAYOUT_TAGS & {tag}
    }
    return _ElementContext(parent.roles | roles, parent.features | features)


def _find_headline(page: Page, contexts: dict) -> Block | None:
    """Return the heading most likely to be the article title, breaking ties by document order."""

    def sort_key(block: Block) -> tuple:
        in_title = block.text in page.title
        is_title_prefix = page.title.startswith(block.text)
        return (
            block.link_chars > 0,
            not is_title_prefix,
            not in_title,
            block.element.tag != "h1",
        )

    headings = (
        b for b in page.blocks if b.element.tag in ("h1", "h2") or b.text == page.title
    )
    candidates = (
        block for block in headings if not contexts[block.element].is_marginal
    )
    return min(candidates, key=sort_key, default=None)


def _get_block_group(block: Block, sizes: Counter) -> _BlockGroup:
    """Return the block's grouping key.

    The container is the block's element, or its parent if the element has no other text.
    """
    element = block.element
    is_only_block = sizes[element] == len(block.text)
    return _BlockGroup(is_only_block and element.parent or element, element.tag)


def _find_headline_scope(
    page: Page, headline: Block | None, sizes: Counter
) -> Element | None:
    """Find the headline's nearest ancestor with more text than just the headline and a byline."""
    scope = headline and headline.element
    while scope and scope.parent and sizes[scope] < len(headline.text) + 60:
        scope = scope.parent
    return scope if sizes[scope] < sizes[page.elements[0]] else None


def _find_repeated_items(page: Page, sizes: Counter) -> set[Element]:
    """Find multi-part siblings that share a tag and leading name, such as comments or teasers."""
    n_parts = Counter(element.parent for element in page.elements if sizes[element])
    n_parts.update({block.element for block in page.blocks})
    signatures = {
        e: (e.parent, e.tag, e.names.split(" ")[0])
        for e in n_parts
        if e and n_parts[e] > 1
    }
    signature_counts = Counter(signatures.values())
    return {
        element
        for element, signature in signatures.items()
        if signature_counts[signature] > 1
    }


def _collect_subtrees(page: Page, roots: set[Element | None]) -> set[Element]:
    members = roots - {None}
    for element in page.elements if members else ():
        if element.parent in members:
            members.add(element)
    return members


def _classify_edge(
    prev: Element, curr: Element, contexts: dict, main_region: set[Element]
) -> int:
    if contexts[prev].is_marginal != contexts[curr].is_marginal:
        return OTHER_ROLE
    if (prev in main_region) != (curr in main_region):
        return OTHER_REGION
    if prev.parent is curr.parent:
        return SIBLINGS
    for inner, outer in ((prev, curr), (curr, prev)):
        if (
            inner.parent is outer
            or inner.parent
            and inner.parent.parent is outer.parent
        ):
            return COUSINS
    return APART
