"""Identify the slots of a wrapper that contain the article.

Elements whose markup identifies them as boilerplate are excluded. The article is the remaining
region around the slot with the most prose, minus link lists and static text repeated across the
host. A host may have many templates, so only slots filled by the current page are candidates.
Text counts as static only if it appears in different articles: pages that share a body or a
headline are treated as duplicates of one article.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from marketframe.llm.pages.wrapper import (
    MAX_TRACKED_TEXTS,
    MAX_TRACKED_OCCURRENCES,
    STATIC_TEXT_MIN_ARTICLES,
    Node,
    Slot,
    text_of_use,
)

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header hidden "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe widget".split()
)

# Tags that are part of the body text rather than containers for it.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())

# Weight applied to the length of prose inside repeated records, such as user comments.
_RECORD_WEIGHT = 0.25

Path = tuple[Node, ...]


def prepare_page_stats(page: Node) -> Node:
    """Tag a single page's wrapper with its body and headline hashes for host-level statistics."""
    paths = _prefer_landmark_paths(
        list(_iter_slot_paths((page,), _count_prose_chars(page)))
    )
    body_hash = _hash_slot_texts(
        path[-1].slot
        for path in paths
        if not (_is_headline(path) or _is_link_heavy(path))
    )
    headline_hash = _hash_slot_texts(_headline_slots(page))
    return page.with_slots(
        lambda slot: slot.in_article(
            body_hash or headline_hash, headline_hash or body_hash
        )
    )


def find_article_slots(wrapper: Node) -> list[Slot]:
    """Return the main-text slots and blocks of the page whose blocks are numbered in ``wrapper``."""
    has_headline = _has_article_headline(wrapper)
    paths = _page_paths(wrapper, has_headline)
    if not paths:
        return []
    main_path = max(_prefer_landmark_paths(paths), key=_content_weight)
    is_main_static = _is_static_slot(main_path[-1].slot, has_headline)

    slots = []
    for path in _article_region(main_path, paths, has_headline):
        slot = path[-1].slot
        if path is main_path or _is_headline(path):
            slots.append(slot)
        elif not _is_link_heavy(path):
            slots.append(
                slot if is_main_static else _drop_static_blocks(slot, has_headline)
            )
    return slots


def _page_paths(wrapper: Node, has_headline: bool) -> list[Path]:
    """Return paths to the page's slots, with weights capped at its template's article count.

    Without the cap, a teaser shared by all templates would outweigh the article of a rare template.
    Pages belong to the same template if they share a headline slot. A page that does not fill the
    host's main content slot is treated as its own template.
    """
    paths = list(_iter_slot_paths((wrapper,), _count_prose_chars(wrapper)))
    host_main_slot = (
        max(_prefer_landmark_paths(paths), key=_content_weight)[-1].slot
        if paths
        else None
    )
    n_template_articles = 1
    if host_main_slot and host_main_slot.blocks:
        template_slots = [
            host_main_slot,
            *(slot for slot in _headline_slots(wrapper) if slot.blocks),
        ]
        article_counts = [
            max(_deduplicate_slot_stats(slot, has_headline).pages, 1)
            for slot in template_slots
        ]
        n_template_articles = min(article_counts)
        if n_template_articles == article_counts[0]:
            return _nonempty_paths(paths)

    def scale_slot(slot: Slot) -> Slot:
        slot = _deduplicate_slot_stats(slot, has_headline)
        scale = (
            n_template_articles / max(slot.pages, n_template_articles)
            if slot.blocks
            else 0
        )
        return slot._replace(
            chars=slot.chars * scale, link_chars=slot.link_chars * scale
        )

    scaled_wrapper = wrapper.with_slots(scale_slot)
    paths = _nonempty_paths(
        _iter_slot_paths((scaled_wrapper,), _count_prose_chars(scaled_wrapper))
    )
    if any(_is_headline(path) or any(map(_is_landmark, path)) for path in paths):
        return paths
    # No headline or landmark found: the article may be in a form outweighed only by a long footer.
    return _nonempty_paths(
        _iter_slot_paths((scaled_wrapper,), _count_content_chars((scaled_wrapper,)))
    )


def _nonempty_paths(paths: Iterable[Path]) -> list[Path]:
    return [path for path in paths if path[-1].slot.blocks]


def _prefer_landmark_paths(paths: list[Path]) -> list[Path]:
    """Return the paths that contain a landmark element, or all paths if none do."""
    return [path for path in paths if any(map(_is_landmark, path))] or paths


def _iter_slot_paths(path: Path, total_prose_chars: int) -> Iterator[Path]:
    """Yield the path to every slot outside boilerplate elements."""
    for node in path[-1].children:
        if node.slot:
            yield (*path, node)
        elif not _is_boilerplate(node, path, total_prose_chars):
            yield from _iter_slot_paths((*path, node), total_prose_chars)


def _is_boilerplate(node: Node, ancestors: Path, total_prose_chars: int) -> bool:
    if not node.tag:
        return False
    tag, *names = node.label.split(".")
    markers = _BOILERPLATE_NAMES.intersection(names) | _BOILERPLATE_TAGS.intersection(
        [tag]
    )
    if (
        not markers
        or markers == {"header"}
        and any(ancestor.tag == "article" for ancestor in ancestors)
    ):
        return False
    # A page-wide form, or a layout named "with-sidebar", can contain the article itself.
    has_article = any(descendant.tag in ("h1", "main") for descendant in node.walk())
    return not (has_article and 2 * _count_prose_chars(node) > total_prose_chars)


def _article_region(
    main_path: Path, paths: list[Path], has_headline: bool
) -> list[Path]:
    """Return the slot paths in the main container and same-named siblings, plus their headline."""
    container = _find_container(main_path)
    depth = len(container) - 1

    def is_in_region(path: Path) -> bool:
        if len(path) <= depth or path[depth].label != container[-1].label:
            return False
        is_named_sibling = "." in path[depth].label and path[depth - 1] is container[-2]
        return path[depth] is container[-1] or is_named_sibling

    start = next(index for index, path in enumerate(paths) if is_in_region(path))
    region_paths = [path for path in paths[start:] if is_in_region(path)]
    if any(map(_is_headline, region_paths)):
        return region_paths
    headlines = [
        p
        for p in paths[:start]
        if _is_headline(p) and not _is_static_slot(p[-1].slot, has_headline)
    ]
    return headlines[-1:] + region_paths


def _find_container(main_path: Path) -> Path:
    """Return the path to the nearest article element, or else the nearest non-repeated container."""
    article_depths = [
        depth for depth, node in enumerate(main_path) if node.tag == "article"
    ]
    if article_depths:
        return main_path[: article_depths[-1] + 1]
    depth = (
        next(
            (d for d, node in enumerate(main_path) if node.repeated), len(main_path) - 1
        )
        - 1
    )
    content_tags = (
        _TEXT_TAGS | _TABLE_TAGS if main_path[-2].tag in _TABLE_TAGS else _TEXT_TAGS
    )
    while (
        main_path[depth].tag in content_tags
        or main_path[depth].label == "section"
        or not main_path[depth].tag
    ):
        depth -= 1
    return main_path[: depth + 1]


def _content_weight(path: Path) -> float:
    slot = path[-1].slot
    distinct_ratio = (
        len(slot.hashes) / slot.count if len(slot.hashes) < MAX_TRACKED_TEXTS else 1
    )
    in_record = any(
        node.repeated and node.tag in ("article", "div", "li") for node in path[:-2]
    )
    return (
        (slot.chars - slot.link_chars)
        * distinct_ratio
        * (_RECORD_WEIGHT if in_record else 1)
    )


def _count_prose_chars(node: Node) -> int:
    return sum(
        descendant.slot.chars - descendant.slot.link_chars
        for descendant in node.walk()
        if descendant.slot
    )


def _count_content_chars(root: Path) -> int:
    """Count prose characters, excluding boilerplate elements that cannot contain an article."""
    return sum(_count_prose_chars(path[-1]) for path in _iter_slot_paths(root, 0))


def _has_article_headline(wrapper: Node) -> bool:
    """Return whether the page's headline is an article title rather than the site name.

    This is true if the headline varies across pages, or if other templates' headlines vary and this
    template has very few articles.
    """
    headlines = _headline_slots(wrapper)
    varying_headlines = [
        slot for slot in headlines if len(slot.hashes) >= STATIC_TEXT_MIN_ARTICLES
    ]
    if not varying_headlines or any(slot.blocks for slot in varying_headlines):
        return bool(varying_headlines)
    n_template_pages = min((slot.pages for slot in headlines if slot.blocks), default=0)
    filled_slots = (
        node.slot for node in wrapper.walk() if node.slot and node.slot.blocks
    )
    template_slots = (slot for slot in filled_slots if slot.pages <= n_template_pages)
    return all(
        len(slot.hashes) < STATIC_TEXT_MIN_ARTICLES * len(slot.blocks)
        for slot in template_slots
    )


def _text_occurrences(slot: Slot, has_headline: bool) -> Sequence[int]:
    """Return a slot's text occurrences, with one entry per text and article."""
    return (
        min(slot.by_body, slot.by_headline, key=len) if has_headline else slot.by_body
    )


def _is_static_slot(slot: Slot, has_headline: bool) -> bool:
    """Return whether a slot repeats the same few texts across different articles."""
    return len(_text_occurrences(slot, has_headline)) >= STATIC_TEXT_MIN_ARTICLES * len(
        slot.hashes
    )


def _drop_static_blocks(slot: Slot, has_headline: bool) -> Slot:
    """Drop a static slot's blocks that occur in multiple articles. Other slots are unchanged."""
    if not _is_static_slot(slot, has_headline):
        return slot
    article_counts = Counter(map(text_of_use, _text_occurrences(slot, has_headline)))
    unique_blocks = {
        index: text_hash
        for index, text_hash in zip(slot.blocks, slot.shown)
        if article_counts[text_hash] < 2
    }
    return slot._replace(blocks=list(unique_blocks), shown=list(unique_blocks.values()))


def _deduplicate_slot_stats(slot: Slot, has_headline: bool) -> Slot:
    """Rescale a slot's totals to count each article once, if all its occurrences are tracked."""
    n_occurrences = len(_text_occurrences(slot, has_headline))
    if not 0 < n_occurrences < MAX_TRACKED_OCCURRENCES:
        return slot
    totals = {name: getattr(slot, name) for name in ("chars", "link_chars", "pages")}
    return slot._replace(
        count=n_occurrences,
        **{name: total * n_occurrences / slot.count for name, total in totals.items()}
    )


def _headline_slots(wrapper: Node) -> list[Slot]:
    return [
        child.slot
        for node in wrapper.walk()
        if node.tag == "h1"
        for child in node.children
        if child.slot
    ]


def _hash_slot_texts(slots: Iterable[Slot]) -> int:
    """Return a combined hash of the slots' texts, or 0 if there are none."""
    return zlib.crc32(
        b"".join(text_hash.to_bytes(4) for slot in slots for text_hash in slot.hashes)
    )


def _is_link_heavy(path: Path) -> bool:
    slot = path[-1].slot
    return 2 * slot.link_chars > slot.chars and path[-2].tag != "p"


def _is_landmark(node: Node) -> bool:
    return node.tag in ("article", "main") and not node.repeated


def _is_headline(path: Path) -> bool:
    return path[-2].tag == "h1"
