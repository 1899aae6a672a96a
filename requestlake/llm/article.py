"""Extract a page's main content using the subtrees that recur across its site."""

from collections import Counter
from collections.abc import Iterable, Iterator

from requestlake.llm.page_tree import Block, Element, Page

# Tags and class/id/role tokens that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_COMMENT_NAMES = frozenset("comment comments discussion replies reply respond".split())
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)

_CONTAINER_TAGS = ("div", "section")


def extract_main_blocks(
    page: Page, recurring: set[Element], site_wide: set[Element]
) -> tuple[list[Block], int]:
    """Return the article's blocks and the number of characters removed as site template.

    Non-recurring content locates the article, and all recurring content outside it is removed.
    Inside it, recurring containers are removed, but paragraphs shared by only some pages are kept
    as quotations. An article that would lose half its text is a near-duplicate and is kept intact.
    """
    duplicated = _find_duplicated_article(page, recurring - site_wide)
    template = _subtrees(page, recurring - duplicated)
    boilerplate = _find_boilerplate(page)
    unique_blocks = _blocks_outside(page.blocks, template | boilerplate)
    markup_article = _find_article_by_markup(page, boilerplate)
    article = markup_article or _infer_article(
        page, list(filter(_is_prose, unique_blocks))
    )

    content_keys = {_sibling_group_key(block.element) for block in unique_blocks}
    containers = {
        e
        for e in template
        if e.tag in _CONTAINER_TAGS and _sibling_group_key(e) not in content_keys
    }
    inner_template = _subtrees(page, article & (site_wide | containers))
    lost_chars, total_chars = (
        _count_chars(_blocks_within(page.blocks, part - boilerplate))
        for part in (inner_template, markup_article)
    )
    removed = (template - article) | (
        set() if 2 * lost_chars >= total_chars > 0 else inner_template
    )

    titles = {block.element for block in unique_blocks if block.element.tag == "h1"}
    candidates = article if titles & article else article | titles
    main_blocks = _blocks_within(page.blocks, candidates - removed - boilerplate)
    return (
        main_blocks if markup_article else list(filter(_is_prose, main_blocks))
    ), _count_chars(_blocks_within(page.blocks, removed))


def _find_duplicated_article(page: Page, on_some_pages: set[Element]) -> set[Element]:
    """Find an article served at several URLs, identified by recurring together with its title."""
    titled = {e for e in on_some_pages if e.has_title}
    parents = {e.parent for e in titled}
    siblings = {
        e for e in on_some_pages if e.parent in parents and e.tag not in _CONTAINER_TAGS
    }
    return _subtrees(page, titled | siblings)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements whose markup identifies them as boilerplate.

    A wrapper's class, id and role are ignored if it contains `<main>`, a titled article, or the
    title and most of the page's text. The title in an article's own header is also exempt.
    """

    def is_main_content(element: Element) -> bool:
        is_large = 2 * element.chars > page.elements[0].chars
        return (
            element.tag == "main"
            or element.has_title
            and (element.tag == "article" or is_large)
        )

    def is_boilerplate(element: Element) -> bool:
        if element in wrappers:
            return element.tag in _BOILERPLATE_TAGS - {"form"}
        names = _COMMENT_NAMES if element.tag == "article" else _BOILERPLATE_NAMES
        return element.tag in _BOILERPLATE_TAGS or not element.names.isdisjoint(names)

    wrappers = set()
    for e in reversed(page.elements):
        if e in wrappers or is_main_content(e):
            wrappers |= {e, e.parent}
    boilerplate = _subtrees(page, filter(is_boilerplate, page.elements))
    in_articles = _subtrees(page, (e for e in page.elements if e.tag == "article"))
    outermost = (e for e in boilerplate & in_articles if e.parent not in boilerplate)
    headers = _subtrees(page, (e for e in outermost if "header" in {e.tag, *e.names}))
    return boilerplate - {e for e in headers if e.tag in ("h1", "h2")}


def _find_article_by_markup(page: Page, boilerplate: set[Element]) -> set[Element]:
    """Return the subtrees marked as `article`, falling back to `main`, excluding teasers."""
    for tag in ("article", "main"):
        matching = (
            e
            for e in page.elements
            if e.tag == tag or e.names in ({tag}, {tag, "body"})
        )
        if candidates := [e for e in matching if e.chars and e not in boilerplate]:
            max_chars = max(e.chars for e in candidates)
            long_candidates = [e for e in candidates if 3 * e.chars >= max_chars]
            return _subtrees(
                page, [e for e in candidates if e.has_title] or long_candidates
            )
    return set()


def _infer_article(page: Page, prose: list[Block]) -> set[Element]:
    """Return the smallest subtree with the title and largest paragraph group, or the whole page."""
    titles = [
        block.element
        for tag in ("h1", "h2")
        for block in prose
        if block.element.tag == tag
    ]
    group_chars: Counter[Element] = Counter()
    for text, _, element in prose:
        group_chars[element.parent if element.tag == "p" else element] += len(text)
    if titles and len(group_chars) > 1:
        del group_chars[titles[0]]
        title_ancestors = set(_self_and_ancestors(titles[0]))
        common_ancestor = next(
            filter(
                title_ancestors.__contains__,
                _self_and_ancestors(max(group_chars, key=group_chars.get)),
            )
        )
        article = _subtrees(page, [common_ancestor])
        if 4 * _count_chars(_blocks_within(prose, article)) >= _count_chars(prose):
            return article
    return set(page.elements)


def _subtrees(page: Page, roots: Iterable[Element]) -> set[Element]:
    covered = set(roots)
    for element in page.elements if covered else ():
        if element.parent in covered:
            covered.add(element)
    return covered


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _sibling_group_key(element: Element) -> tuple:
    return element.parent, element.tag, element.names


def _is_prose(block: Block) -> bool:
    return 2 * block.link_chars <= len(block.text)


def _blocks_within(blocks: list[Block], elements: set[Element]) -> list[Block]:
    return [block for block in blocks if block.element in elements]


def _blocks_outside(blocks: list[Block], elements: set[Element]) -> list[Block]:
    return [block for block in blocks if block.element not in elements]


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
