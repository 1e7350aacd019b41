"""Parse HTML into text lines, one per block, and classify each line using the markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page zones, from least to most likely to be the main content. FURNITURE is boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Block elements start a new line; void elements have no end tag.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that are implicitly closed by the next sibling with the same tag.
ITEM_TAGS = frozenset("dd dt li option td th tr".split())

# Tags, and keywords in a class, id or role, that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar signup sponsor sponsored subscribe toolbar topbar""".split()
)
# Keywords in a class or id that suggest, but do not prove, that an element contains the article.
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?:[\s/][^>]*+)?(?:>|\Z)
        (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)
    |\Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar or tag-cookies describe the page, not the element they are set on.
_DESCRIPTIVE_CLASS_RE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


class Line(NamedTuple):
    """The text of one block, its zone, and whether all of its words are link text."""

    text: str
    zone: int
    only_links: bool


class Layout(NamedTuple):
    """A page's title, lines, headline line index and line ranges of candidate containers."""

    title: str
    lines: list[Line]
    headline: int | None
    containers: list[range]


class _Element(NamedTuple):
    tag: str
    zone: int
    is_container: bool
    first_line: int


def parse_layout(html: str) -> Layout:
    """Parse a page into its non-empty lines. Missing and unmatched end tags are tolerated."""
    title = ""
    lines = []
    headline_index = None
    containers = []
    pos = 0
    fragments = []
    link_flags = set()
    line_zone = UNMARKED
    stack = [_Element("", UNMARKED, False, 0)]
    open_tag_counts = Counter()

    def close_tag(tag: str) -> None:
        target_count = max(open_tag_counts[tag] - 1, 0)
        while open_tag_counts[tag] > target_count:
            element = stack.pop()
            open_tag_counts[element.tag] -= 1
            if element.is_container:
                containers.append(range(element.first_line, len(lines)))

    for markup in _MARKUP_RE.finditer(html):
        text = html[pos : markup.start()]
        pos = markup.end()
        if text and (stack[-1].zone != FURNITURE or line_zone == FURNITURE):
            fragments.append(unescape(text))
            if any(map(str.isalnum, fragments[-1])):
                link_flags.add(open_tag_counts["a"] > 0)
        tag = (markup["tag"] or "").lower()
        ends_line = tag in BLOCK_TAGS or not markup[0]
        if ends_line:
            if words := "".join(fragments).split():
                lines.append(Line(" ".join(words), line_zone, link_flags == {True}))
            fragments, link_flags = [], set()

        if markup["end"]:
            close_tag(tag)
        elif tag and tag not in VOID_TAGS:
            if tag in BLOCK_TAGS:
                close_tag("p")
            if tag == "a" or tag in ITEM_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            if (
                tag in BLOCK_TAGS
                or tag == "a"
                or not markup["attributes"].endswith("/")
            ):
                classification = _classify_element(
                    tag, markup["attributes"], stack[-1].zone
                )
                stack.append(_Element(tag, *classification, len(lines)))
                open_tag_counts[tag] += 1
            if tag == "h1" and headline_index is None and stack[-1].zone != FURNITURE:
                headline_index = len(lines)
        elif not title and (markup["raw"] or "").lower() == "title":
            title = markup["content"].strip()
        if ends_line:
            line_zone = stack[-1].zone
    return Layout(title, lines, headline_index, containers)


def _classify_element(
    tag: str, attribute_text: str, parent_zone: int
) -> tuple[int, bool]:
    """Return an element's zone and whether its attributes suggest that it contains the article."""
    attribute_matches = _ATTRIBUTE_RE.findall(attribute_text)
    attributes = {name.lower(): "".join(value) for name, *value in attribute_matches}
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN), False
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone, False

    identifiers = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    keywords = set(
        map(str.lower, _WORD_RE.findall(_DESCRIPTIVE_CLASS_RE.sub("", identifiers)))
    )
    boilerplate_markers = keywords & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
    if parent_zone >= MAIN or keywords & CONTENT_KEYWORDS - {"main"}:
        # An article's header contains its headline, so it is not boilerplate.
        boilerplate_markers -= {"header"}
    style = attributes.get("style", "").replace(" ", "")
    if boilerplate_markers or "hidden" in attributes or "display:none" in style:
        return FURNITURE, False
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    return ARTICLE if is_article else parent_zone, bool(keywords & CONTENT_KEYWORDS)
