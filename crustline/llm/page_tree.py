"""Parse HTML into an element tree and flag boilerplate based on tags and attributes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by category.
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
)
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
HEAD_TAGS = _name_set("base link meta noscript script style template title")
NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist embed head iframe input link map meta noframes noscript object "
    "option script select source style svg template textarea title video"
)
BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav")
# Optional end tags: start tag -> (tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": (_name_set("li"), _name_set("ul ol menu")),
    "dt": (_name_set("dt dd"), _name_set("dl")),
    "dd": (_name_set("dt dd"), _name_set("dl")),
    "td": (_name_set("td th"), _name_set("tr table")),
    "th": (_name_set("td th"), _name_set("tr table")),
    "tr": (_name_set("tr"), _name_set("table")),
    "a": (_name_set("a"), _name_set("table")),
}
# Matches the nesting limit in browsers; deeper elements become siblings.
MAX_DEPTH = 512

# ARIA roles, and keywords in class, id and itemprop attributes, that indicate boilerplate.
BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_KEYWORDS = _name_set(
    "ad ads adsbygoogle adsense advert adverts advertisement advertising aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar trending widget"
)
ARTICLE_KEYWORDS = _name_set("article entry post story")
# Classes such as has-sidebar or tag-social are modifiers and do not identify the element's role.
QUALIFIERS = _name_set("category has no tag with without")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references far outside the Unicode range, which Python may fail to parse.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its text and child elements in document order."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    content: list["Element | str"] = field(default_factory=list)
    is_unseen: bool = False
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False

    @property
    def children(self) -> list["Element"]:
        """The child elements, excluding text nodes."""
        return [node for node in self.content if isinstance(node, Element)]


def parse_page(html: str) -> list[Element]:
    """Return all elements in document order, body first, with character references decoded."""
    builder = _TreeBuilder()
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    markup = OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html).replace("<![", "<!-[")
    # A trailing tag flushes buffered text. Calling close() would too, but it retries every
    # unterminated tag in quadratic time, whereas browsers drop the rest of the page.
    builder.feed(f"{markup}<br>")
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body")]
        self.open = self.elements[:]
        self.open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_TAGS:
            self._close({"head"})
        if tag in ("html", "body"):
            self._close({"head"})
            return
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if (
            self.open_tags["p"]
            and tag not in INLINE_TAGS
            and tag not in NON_TEXT_TAGS
            and tag != "br"
        ):
            self._close({"p"}, NON_TEXT_TAGS)
        element = self._new_element(tag, {name: value or "" for name, value in attrs})
        element.parent.content.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self.open_tags["p"]:
            # Browsers render these unmatched end tags as line breaks.
            self.handle_starttag("br", [])
        else:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        self.open[-1].content.append(data)

    def _close(
        self, tags: set[str], scope_boundaries: frozenset[str] = frozenset()
    ) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self.open_tags[self.open.pop().tag] -= 1
                return
            if self.open[depth].tag in scope_boundaries:
                return

    def _new_element(self, tag: str, attributes: dict[str, str]) -> Element:
        if len(self.open) > MAX_DEPTH:
            self._close({self.open[-1].tag})
        parent = self.open[-1]
        classes = attributes.get("class", "")
        role = attributes.get("role")
        # Skip headings and code blocks, whose ids and classes reflect topic or syntax, not layout.
        should_match_keywords = attributes and not (
            tag in HEADING_TAGS or self.open_tags["pre"]
        )
        names = (attributes.get(name, "") for name in ("class", "id", "itemprop"))
        tokens = (
            _tokenize_names(" ".join(names)) if should_match_keywords else frozenset()
        )
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        in_article = (
            parent.in_article or is_article or not tokens.isdisjoint(ARTICLE_KEYWORDS)
        )
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or "style" in attributes
            and bool(HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or not tokens.isdisjoint(BOILERPLATE_KEYWORDS)
            or (tag == "header" or "header" in tokens)
            and not (in_article or self.open_tags["main"])
        )
        return Element(
            tag, parent, classes, [], is_hidden, is_boilerplate, is_article, in_article
        )


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    token_lists = (
        [part.lower() for part in NAME_PART_PATTERN.findall(name)]
        for name in names.split()
    )
    return frozenset(
        token
        for tokens in token_lists
        if QUALIFIERS.isdisjoint(tokens)
        for token in tokens
    )
