"""Parse a web page into a tree of text containers and score each as a main content candidate."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from html.parser import HTMLParser

# HTML tags grouped by their role in a page.
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd caption figcaption summary".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_GROUP_TAGS = frozenset(
    "ul ol dl blockquote figure table thead tbody tfoot tr details address".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main td th center form fieldset hgroup".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog".split())
_IGNORED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas audio video button select "
    "textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUP_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Elements with optional end tags: tag -> (open tags it closes, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}

# Words in a class, id or role that indicate boilerplate or main content. Stems also match inside
# longer words, as in "commentlist".
_BOILERPLATE_WORDS = frozenset(
    """ad ads alert complementary consent contentinfo disclaimer discussion disqus foot gdpr header
    login masthead modal nav navbar navigation notice notification pager pagination popup promo
    recommended related replies reply search share sharing side signup social toolbar topbar
    topnav widget""".split()
)
_BOILERPLATE_STEMS = re.compile(
    "advert|adsby|banner|breadcrumb|comment(?!ary)|cookie|dialog(?!ue)|footer|menu|newsletter"
    "|sidebar|sponsor|subscribe$"
)
_ADVERT_WORD = re.compile("ads?$|advert|adsby")
_CONTENT_WORDS = frozenset(
    "article articlebody body content entry main post story text".split()
)

# Class names such as has-sidebar describe an element's state or topic, so they are ignored.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category|author)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
_TAG_START = re.compile(r"<[A-Za-z/!?]")

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 256


class Element:
    """A block-level element. ``children`` holds child elements and its own text blocks as strings."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ):
        self.tag, self.parent = tag, parent
        self.children: list[Element | str] = []
        self.classes = attributes.get("class") or ""
        # Use only the first class, as the others tend to vary between pages. Its digits may vary too.
        name = (self.classes.split() or [attributes.get("id") or ""])[0].lower()
        self.path = "/".join(
            filter(None, [parent and parent.path, f"{tag}.{name}".rstrip(".")])
        )

        words = _tokenize_names(
            *(attributes.get(key) for key in ("class", "id", "role", "itemprop"))
        )
        markers = _find_boilerplate_markers(words)
        self.is_hidden = _is_hidden(attributes)
        self.is_furniture = tag in _BOILERPLATE_TAGS or tag == "form" or bool(markers)
        self.is_header = (markers | {tag} & _BOILERPLATE_TAGS) == {"header"}
        self.is_named_content = tag in ("article", "main") or bool(
            words & _CONTENT_WORDS
        )
        self.is_in_content = self.is_named_content or bool(
            parent and parent.is_in_content
        )
        self.has_title = tag == "h1"
        self.has_landmark = tag in ("h1", "main")
        self.characters = self.linked_characters = self.links = 0
        self.weight = self.score = 0.0

    def paths(self) -> tuple[str, str]:
        """Return the element's tag and class path, and a generalized path with digits masked."""
        return self.path, _DIGITS.sub("#", self.path)


def _tokenize_names(*names: str | None) -> set[str]:
    cleaned_names = _MODIFIER_CLASS.sub("", " ".join(filter(None, names)))
    return {word.lower() for word in _NAME_WORD.findall(cleaned_names)}


def _find_boilerplate_markers(words: set[str]) -> set[str]:
    return words & _BOILERPLATE_WORDS | set(filter(_BOILERPLATE_STEMS.search, words))


def _is_inline_boilerplate(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether it is hidden, an advert, or a custom element such as ``cookie-banner``.

    Other classes say too little within a line: a ``comment`` there may be part of a code listing.
    """
    if (
        "-" in tag
        and _find_boilerplate_markers(words := _tokenize_names(tag))
        and not words & _CONTENT_WORDS
    ):
        return True
    if "class" in attributes and any(
        map(_ADVERT_WORD.match, _tokenize_names(attributes["class"]))
    ):
        return True
    return bool(attributes) and _is_hidden(attributes)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


class Outline(HTMLParser):
    """A parsed page. Accepts any string; unclosed tags are closed along with their parents."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._text: list[str] = []
        self._in_link = False
        self._unread: list[str] = []
        self.feed(html)
        # A page may be truncated mid-tag, and close() would emit the partial tag as text.
        if not _TAG_START.match(self.rawdata):
            self.close()
        self._end_block()
        self._score()

    def ranked(self) -> list[Element]:
        """Return the candidate content containers, highest score first."""
        return sorted(
            (elem for elem in self.elements if elem.score), key=lambda elem: -elem.score
        )

    def main_text(self, path: str | None = None) -> tuple[str | None, str]:
        """Return the path and text of the best container at ``path``, or else the best overall."""
        ranked = self.ranked()
        path_matches = (elem for elem in ranked if path and path in elem.paths())
        if (best := next(path_matches, ranked[0] if ranked else None)) is None:
            return None, ""
        signature = (best.parent, best.path, best.classes)
        # An article may span several sibling containers, such as sections separated by ads.
        parts = [
            elem
            for elem in self.elements
            if (elem.parent, elem.path, elem.classes) == signature
        ]
        parts = parts if best.classes or best.tag in ("article", "section") else [best]
        return best.path, "\n".join(
            text for elem in parts if elem.score for text in _iter_text_blocks(elem)
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread:
            self._unread[_MAX_DEPTH:] = [] if tag in _VOID_TAGS else [tag]
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._end_nearest({"p"}, _BLOCK_TAGS)
            if tag in _IMPLIED_END_TAGS:
                self._end_nearest(*_IMPLIED_END_TAGS[tag])
            del self._open[_MAX_DEPTH:]
            self.elements.append(element := Element(tag, dict(attrs), self._open[-1]))
            self._open[-1].children.append(element)
            self._open.append(element)
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in _IGNORED_TAGS
            or tag not in _VOID_TAGS
            and _is_inline_boilerplate(tag, dict(attrs))
        ):
            self._unread.append(tag)
        elif tag == "a":
            self._in_link = "href" in dict(attrs)
            self._open[-1].links += self._in_link

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unread:
            del self._unread[-1 - self._unread[::-1].index(tag) :]
        elif tag in _BLOCK_TAGS:
            self._unread.clear()
            self._end_block()
            self._end_nearest(_HEADING_TAGS if tag in _HEADING_TAGS else {tag}, ())
            self._in_link = False
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._text.append(data)
            if self._in_link:
                self._open[-1].linked_characters += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def _end_nearest(self, tags: Container[str], scope_tags: Container[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
            if len(self._open) == depth or self._open[depth].tag in scope_tags:
                return

    def _end_block(self) -> None:
        if block := " ".join("".join(self._text).split()):
            self._open[-1].children.append(block)
            self._open[-1].characters += len(block)
        self._text.clear()

    def _score(self) -> None:
        """Score each container, giving its own text full weight and nested containers half weight."""
        for elem in self.elements:
            elem.weight = elem.characters - 0.9 * elem.linked_characters
        page_characters = sum(elem.characters for elem in self.elements)
        for elem in reversed(self.elements[1:]):
            # An element wrapping the title and most of the text is not boilerplate, despite its name.
            if elem.has_landmark and 2 * elem.characters > page_characters:
                elem.is_furniture &= elem.tag in _BOILERPLATE_TAGS or elem.is_header
            parent = elem.parent
            parent.has_landmark |= elem.has_landmark
            parent.characters += elem.characters
            if not elem.is_hidden and not elem.is_furniture and not _is_menu(elem):
                parent.linked_characters += elem.linked_characters
                parent.links += elem.links
                parent.weight += (
                    elem.weight / 2 if elem.tag in _CONTAINER_TAGS else elem.weight
                )
            if not elem.is_furniture or elem.is_header and elem.is_in_content:
                parent.has_title |= elem.has_title

        eligible = {None}
        for elem in self.elements:
            if elem.parent in eligible and not elem.is_hidden and not elem.is_furniture:
                eligible.add(elem)
                if (elem.tag in _CONTAINER_TAGS or not elem.parent) and not _is_menu(
                    elem
                ):
                    elem.score = elem.weight * _content_prior(elem)


def _content_prior(container: Element) -> float:
    """Return a score multiplier based on the container's tag, name and whether it has a title."""
    name_boost = 1.5 if container.is_named_content else 1
    title_boost = 2.5 if container.has_title and container.parent else 1
    return (8 if container.tag == "article" else name_boost) * title_boost


def _is_menu(element: Element) -> bool:
    is_link_dense = (
        element.links >= 3 and element.linked_characters >= 0.6 * element.characters
    )
    return (
        is_link_dense
        and element.tag not in _PARAGRAPH_TAGS
        and element.tag != "article"
    )


def _iter_text_blocks(container: Element) -> Iterator[str]:
    """Yield non-boilerplate text in document order, keeping only headings from the article header."""
    in_article = "/article" in container.path
    stack = [(child, False) for child in reversed(container.children)]
    while stack:
        node, in_header = stack.pop()
        if isinstance(node, str):
            if not in_header:
                yield node
            continue
        is_article_header = node.is_header and node.is_in_content
        if node.is_hidden or node.is_furniture and not is_article_header:
            continue
        if in_article or not _is_menu(node):
            in_header = (
                in_header or is_article_header
            ) and node.tag not in _HEADING_TAGS
            stack.extend((child, in_header) for child in reversed(node.children))
