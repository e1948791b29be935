"""Extract markup and text features that distinguish article content from boilerplate."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

from twinclock.llm.blocks import (
    GROUPING_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)

# Markup labels for a block: boilerplate, outside or inside the element declared as the article, or
# no signal from the markup.
FURNITURE = "furniture"
OUTSIDE = "outside"
INSIDE = "inside"
UNMARKED = "unmarked"

# Tags, and tokens in classes, ids and roles, that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog search".split())
BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation topnav subnav menu menubar breadcrumb breadcrumbs crumbs pagination pager
    toolbar topbar masthead skip footer foot contentinfo copyright colophon legal disclaimer
    sidebar side aside rail complementary widget widgets related recommended popular trending tags
    ad ads advert adverts advertisement advertising adsbygoogle adslot banner sponsor sponsored
    promo cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay paywall
    newsletter subscribe subscription signup login search share sharing social toc
    """.split())
COMMENT_NAMES = frozenset(
    "comment comments commentlist reply replies respond responses discussion disqus".split()
)
# Tokens that mark the article itself or the page section that contains it.
ARTICLE_NAMES = frozenset("article post entry story".split())
CONTENT_NAMES = ARTICLE_NAMES | {"content", "main"}

# Each block feature's contribution to the log-odds of being content, before any training.
PRIOR_WEIGHTS = {
    "any": -2.5,
    "in_core": 4.0,
    "before_headline": -2.0,
    "unlike_core": -2.0,
    "some_links": -1.5,
    "mostly_links": -5.5,
    "few_words": -0.7,
    "many_words": 0.8,
    "sentence": 0.5,
    "headline": 5.0,
    "heading": 0.5,
    "paragraph": 0.5,
    "notice_wording": -1.5,
}

_INDICATOR_NAMES = BOILERPLATE_NAMES | COMMENT_NAMES
_NOTICE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|cookies?|advertisement|sponsored|subscribe|sign (?:in|up))\b",
    re.IGNORECASE,
)
_MAX_NOTICE_CHARS = 200
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
# Matches a heading that starts a section of comments or teasers.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(?:(?:\d+ |reader |user )?(?:comments?|kommentare|commentaires|comentarios)"
    r"|\d+ (?:responses|replies)|(?:\d+|one) (?:thoughts? on|responses? to) [\"“].*"
    r"|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories| links)?)[\W\d]*",
    re.IGNORECASE,
)
# Labels shown above adverts, in English, German, French and Spanish.
_ADVERT_LABELS = frozenset(
    "advertisement sponsored anzeige werbung publicité publicidad".split()
)
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
# Tags where the name "header" means a section or table header rather than the page header.
_INNER_HEADER_TAGS = _SUBHEADING_TAGS | {"thead", "th"}
# Titles may be truncated, so only this many leading characters of a heading need to match.
_TITLE_CHARS = 40
# Score multipliers for a container that is an article, is named as content, follows a headline, or
# also contains that headline, respectively.
_ARTICLE_FACTOR = 16
_NAMED_FACTOR = 4
_OPENING_FACTOR = 4
_HEADED_FACTOR = 8


class BlockFeatures(NamedTuple):
    block: Block
    markup: str
    traits: list[str]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _select_subtrees(
    page: Page, predicate: Callable[[Element], object]
) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    selected = set()
    for elem in page.elements:
        if elem.parent in selected or predicate(elem):
            selected.add(elem)
    return selected


def _is_article(element: Element) -> bool:
    return element.tag == "article" or {"article", "body"} <= element.names


def _is_declared_content(element: Element) -> bool:
    return element.tag == "main" or element.names == {"main"} or _is_article(element)


def _is_anchored_section(element: Element, first_block: Block) -> bool:
    """Return whether a section is named after its heading (e.g. "search-engines"), not a role."""
    if (
        element.tag != "section"
        or element.classes
        or first_block.owner.tag not in HEADING_TAGS
    ):
        return False
    words = set(re.findall(r"[a-z]+", first_block.text.lower()))
    return element.names <= words and not element.names <= _INDICATOR_NAMES


def _find_trailing_sections(page: Page) -> set[Element]:
    """Find comment and teaser sections with no wrapper: a heading and the containers after it.

    Running text ends such a section, so an article section titled "Comments" does not match.
    """
    trailing, heading_by_parent = set(), {}
    for elem in page.elements:
        if elem.end == elem.start:
            continue
        if elem.tag in _SUBHEADING_TAGS and _TRAILING_SECTION_PATTERN.fullmatch(
            page.blocks[elem.start].text
        ):
            heading_by_parent[elem.parent] = elem
        elif elem.tag in PARAGRAPH_TAGS:
            heading_by_parent.pop(elem.parent, None)
        elif elem.parent in heading_by_parent and not _is_declared_content(elem):
            trailing |= {heading_by_parent[elem.parent], elem}
    return trailing


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate by name or heading, and all their descendants.

    Names are unreliable on wrappers, such as a form around the whole page. They are ignored on an
    element that contains ``<main>``, or most of the text plus a headline or the first article.
    They are also ignored on an article that has the page's headline or is its only story, and when
    no content would remain. A header is boilerplate unless it belongs to an article, and a footer
    is boilerplate unless it attributes a blockquote.
    """
    blocks = page.blocks
    non_empty = [elem for elem in page.elements if elem.end > elem.start]
    cum_chars = [0, *accumulate(len(block.text) - block.linked for block in blocks)]
    cum_headlines = [0, *accumulate(block.owner.tag == "h1" for block in blocks)]
    main_path = set(
        _iter_self_and_ancestors(
            next((elem for elem in non_empty if elem.tag == "main"), None)
        )
    )
    declared_path = set(
        _iter_self_and_ancestors(next(filter(_is_declared_content, non_empty), None))
    )
    in_article = _select_subtrees(
        page, lambda elem: _is_declared_content(elem) or elem.names & ARTICLE_NAMES
    )
    content_candidates = (elem for elem in non_empty if elem.names & CONTENT_NAMES)
    content = next(
        (elem for elem in content_candidates if not elem.names & _INDICATOR_NAMES), None
    )
    num_articles = sum(map(_is_article, non_empty))
    content_path = set(_iter_self_and_ancestors(content))
    trailing_sections = _find_trailing_sections(page)

    def is_wrapper(elem: Element) -> bool:
        num_chars = cum_chars[elem.end] - cum_chars[elem.start]
        is_multi_block = elem.end - elem.start > 1
        num_headlines = cum_headlines[elem.end] - cum_headlines[elem.start]
        has_headline = is_multi_block and num_headlines > 0
        is_story = elem.tag == "article" and not ARTICLE_NAMES.isdisjoint(
            elem.classes.split()
        )
        has_article = elem in declared_path and (
            is_story or not elem.names & COMMENT_NAMES
        )
        if (
            has_article
            and num_headlines == cum_headlines[-1]
            and (has_headline or (is_story and num_articles == 1))
        ):
            return True
        spans_page = (
            not declared_path
            and not cum_headlines[-1]
            and cum_chars[-1] - num_chars < _MAX_NOTICE_CHARS
        )
        has_content = spans_page and is_multi_block and elem in content_path
        return 2 * num_chars > cum_chars[-1] and (
            has_article or has_headline or has_content
        )

    def is_boilerplate(elem: Element) -> bool:
        if elem in main_path or elem.end == elem.start or not elem.parent:
            return False
        first_block = blocks[elem.start]
        is_multi_block = elem.end - elem.start > 1
        is_inner_header = (
            first_block.owner.tag if elem.tag == "tr" else elem.tag
        ) in _INNER_HEADER_TAGS
        is_header = elem.tag == "header" or (
            "header" in elem.names and not is_inner_header
        )
        if elem.tag in BOILERPLATE_TAGS or (is_header and elem not in in_article):
            return (elem.tag, elem.parent.tag) != ("footer", "blockquote")
        has_indicator = elem.names & _INDICATOR_NAMES and not _is_anchored_section(
            elem, first_block
        )
        if elem.tag == "form" or has_indicator or elem in trailing_sections:
            return not is_wrapper(elem)
        if not is_multi_block:
            return elem.tag == "div" and first_block.text.lower() in _ADVERT_LABELS
        starts_with_subheading = (
            elem.start and first_block.owner.tag in _SUBHEADING_TAGS
        )
        return bool(
            starts_with_subheading
            and _TRAILING_SECTION_PATTERN.fullmatch(first_block.text)
        )

    return _select_subtrees(page, is_boilerplate)


def _find_headlines(page: Page, boilerplate: set[Element]) -> list[Block]:
    """Return the longest heading that matches the page title, or else all non-boilerplate h1s."""
    headings = [block for block in page.blocks if block.owner.tag in HEADING_TAGS]
    title_matches = [
        block
        for block in headings
        if block.text[:_TITLE_CHARS] in page.title
        and 3 * len(block.text) > len(page.title)
        # The site name also appears in titles, but it is short and located in boilerplate.
        if block.owner not in boilerplate
        or (block.owner.tag == "h1" and block.text.count(" ") > 2)
    ]
    if title_matches:
        return [
            max(
                title_matches,
                key=lambda block: (len(block.text), block.owner not in boilerplate),
            )
        ]
    return [
        block
        for block in headings
        if block.owner.tag == "h1" and block.owner not in boilerplate
    ]


def _find_main_container(
    page: Page, candidates: Sequence[Block], headlines: Sequence[Block]
) -> Element:
    """Find the article's container by scoring each container on its own non-link text."""
    containers = {}
    for elem in page.elements:
        is_data_cell = elem.tag == "td" and elem.end - elem.start < 2
        in_flow = (
            elem.tag in PARAGRAPH_TAGS or elem.tag in GROUPING_TAGS or is_data_cell
        )
        containers[elem] = containers[elem.parent] if in_flow else elem
    scores = Counter()
    boosts = {}
    headline_container = None
    headline_elems = {block.owner for block in headlines}
    for block in candidates:
        elem, num_chars = containers[block.owner], len(block.text) - block.linked
        parent = containers.get(elem.parent, elem)
        is_single_block = elem.end - elem.start == 1
        scores[elem] += 2 * num_chars
        # Comments and teasers are separate small containers that must not inflate the parent's score.
        scores[parent] += num_chars if is_single_block or elem.tag == "section" else 0
        if block.owner in headline_elems:
            headline_container = elem
        elif (
            headline_container
            and num_chars
            and (block.owner.tag == "p" or block.text.endswith(_SENTENCE_ENDS))
        ):
            for container in (elem, parent) if is_single_block else (elem,):
                boosts[container] = _OPENING_FACTOR * _HEADED_FACTOR ** (
                    container is headline_container
                )
            headline_container = None
    in_article = _select_subtrees(page, _is_article)
    in_content = _select_subtrees(
        page, lambda elem: _is_declared_content(elem) or elem.names & CONTENT_NAMES
    )

    def get_weighted_score(elem: Element) -> int:
        content_signals = (elem in in_content) + bool(elem.names & CONTENT_NAMES)
        factor = (
            _ARTICLE_FACTOR ** (elem in in_article) * _NAMED_FACTOR**content_signals
        )
        return scores[elem] * boosts.get(elem, 1) * factor

    return max(scores, key=get_weighted_score, default=page.elements[0])


def _expand_to_matching_siblings(page: Page, container: Element) -> set[Element]:
    """Return the container, its siblings with the same tag and classes, and their descendants."""
    if container.tag == "article" or not (
        container.classes or container.tag == "section"
    ):
        return _select_subtrees(page, lambda elem: elem is container)
    get_signature = attrgetter("parent", "tag", "classes")
    return _select_subtrees(
        page, lambda elem: get_signature(elem) == get_signature(container)
    )


def _get_block_features(block: Block, **context_features: bool) -> list[str]:
    text, tag = block.text, block.owner.tag
    link_density = block.linked / len(text)
    num_words = max(text.count(" ") + 1, len(text) // 12)
    features = context_features | {
        "any": True,
        "some_links": 0.3 < link_density <= 0.6,
        "mostly_links": link_density > 0.6,
        "few_words": num_words < 5,
        "many_words": num_words >= 15,
        "sentence": text.endswith(_SENTENCE_ENDS),
        "heading": tag in HEADING_TAGS,
        "paragraph": tag == "p",
        "notice_wording": len(text) < _MAX_NOTICE_CHARS
        and _NOTICE_PATTERN.search(text),
    }
    return [feature for feature, is_active in features.items() if is_active]


def extract_block_features(html: str) -> list[BlockFeatures]:
    """Return each block of a page with its markup label and features."""
    page = parse_page(html, _INDICATOR_NAMES)
    boilerplate = _find_boilerplate(page)
    headlines = _find_headlines(page, boilerplate)
    boilerplate -= {block.owner for block in headlines}
    candidates = [block for block in page.blocks if block.owner not in boilerplate]
    container = _find_main_container(page, candidates, headlines)
    ancestors = list(_iter_self_and_ancestors(container))
    main_elems = _expand_to_matching_siblings(page, container)
    articles = [elem for elem in ancestors if _is_article(elem)]
    declared_content = (
        articles[-1]
        if articles
        else next(filter(_is_declared_content, ancestors), None)
    )
    headline_elems = [
        block.owner for block in headlines if block.owner.start < container.end
    ]
    headline = next(
        (elem for elem in headline_elems if elem in main_elems),
        headline_elems[-1] if headline_elems else None,
    )
    chars_by_tag = Counter()
    for block in candidates:
        chars_by_tag[block.owner.tag] += len(block.text) * (block.owner in main_elems)

    def build_features(block: Block) -> BlockFeatures:
        owner = block.owner
        markup = INSIDE if articles else UNMARKED
        if owner in boilerplate:
            markup = FURNITURE
        elif declared_content and not declared_content.holds(owner):
            is_adjacent_headline = (
                owner is headline and owner.end == declared_content.start
            )
            markup = UNMARKED if is_adjacent_headline else OUTSIDE
        features = _get_block_features(
            block,
            in_core=owner in main_elems,
            headline=owner is headline,
            before_headline=bool(headline) and owner.end <= headline.start,
            unlike_core=chars_by_tag["p"] > chars_by_tag["div"]
            and owner.tag == "div"
            and owner is not container,
        )
        return BlockFeatures(block, markup, features)

    return list(map(build_features, page.blocks))
