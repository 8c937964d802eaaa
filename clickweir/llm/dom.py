"""A lenient HTML parser that builds a DOM tree with the counts needed to compute text density."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas select textarea button".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
CONTAINER_TAGS = frozenset("body article main section div td center form".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
GROUPING_TAGS = frozenset("div section ul ol".split())
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, {"td"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Tags, ARIA roles and class or id words that identify boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu banner contentinfo complementary search dialog alert alertdialog".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sidebar social sponsor sponsored subscribe".split()
)
# In a name like "has-sidebar", these words describe an element's contents or surroundings, not the element itself.
LAYOUT_WORDS = frozenset("has with without no".split())
# Link count and link density thresholds for classifying an unmarked grouping element as a menu.
MENU_MIN_LINKS = 3
MENU_MIN_LINK_DENSITY = 0.8

# Browsers limit element nesting to about the same depth.
MAX_DEPTH = 512

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, or a `#text` node for text directly inside a container. Counts cover the whole subtree."""

    tag: str
    parent: "Element | None"
    first_piece: int
    end_piece: int = 0
    children: list["Element"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    holds_title: bool = False
    is_furniture: bool = False
    is_unseen: bool = False

    @property
    def is_container(self) -> bool:
        return self.tag in CONTAINER_TAGS

    @property
    def is_menu(self) -> bool:
        is_link_dense = (
            self.links >= MENU_MIN_LINKS
            and self.link_chars > MENU_MIN_LINK_DENSITY * self.chars
        )
        return self.tag in GROUPING_TAGS and is_link_dense and not self.holds_title

    def path_to_body(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class Page(HTMLParser):
    """A parsed page: `elements` in document order (body first) and visible text pieces paired with their elements."""

    def __init__(self) -> None:
        super().__init__()
        self.body = Element("body", None, 0)
        self.elements = [self.body]
        self._pieces: list[tuple[str, Element]] = []
        self._open = [self.body]
        self._open_tags: Counter[str] = Counter()

    @classmethod
    def parse(cls, html: str) -> "Page":
        page = cls()
        page.feed(html)
        page.close()
        page._close_from(0)
        page._add_up()
        return page

    def text_of(self, blocks: list[Element]) -> str:
        """Return the text of `blocks` in document order, excluding boilerplate. Overlapping text is included once."""
        parts, pos = [], 0
        for block in sorted(blocks, key=lambda block: block.first_piece):
            pieces = self._pieces[max(pos, block.first_piece) : block.end_piece]
            parts += [" "] * (block.first_piece > pos) + [
                text for text, element in pieces if not element.is_furniture
            ]
            pos = max(pos, block.end_piece)
        return " ".join("".join(parts).split())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        if (
            tag not in INLINE_TAGS
            and tag not in IGNORED_TAGS
            and not self._open[-1].is_unseen
        ):
            if tag != "br":
                self._end({"p"})
            self._pieces.append((" ", self.body))
        if tag in VOID_TAGS or (
            len(self._open) > MAX_DEPTH
            and (tag not in IGNORED_TAGS or self._open[-1].is_unseen)
        ):
            self._open[-1].tags += 1
            return
        attributes = {name: value or "" for name, value in attrs}
        element = self._add_element(tag)
        element.is_unseen = (
            element.parent.is_unseen or tag in IGNORED_TAGS or _is_hidden(attributes)
        )
        element.is_furniture = self._is_marked_as_furniture(tag, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag}) and tag in (
            "p",
            "br",
        ):
            self._pieces.append((" ", self.body))

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unseen:
            return
        char_count = len(data.strip())
        if char_count and element.is_container:
            element = self._add_element("#text")
            element.end_piece = element.first_piece + 1
        element.chars += char_count
        element.link_chars += char_count if self._open_tags["a"] else 0
        self._pieces.append((data, element))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat `<![` as the start of a comment, as browsers do, because HTML has no marked sections."""
        return self.parse_bogus_comment(start, report)

    def _add_element(self, tag: str) -> Element:
        element = Element(
            tag, self._open[-1], len(self._pieces), holds_title=tag in ("h1", "main")
        )
        element.parent.children.append(element)
        self.elements.append(element)
        return element

    def _is_marked_as_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        markers = {tag} & BOILERPLATE_TAGS
        if attributes:
            # On inline elements and headings these words have other meanings, such as a comment in a code listing.
            if tag not in INLINE_TAGS and tag not in HEADING_TAGS:
                for (
                    name
                ) in (
                    f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
                ):
                    words = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name)))
                    if words.isdisjoint(LAYOUT_WORDS):
                        markers |= words & BOILERPLATE_WORDS
            markers |= BOILERPLATE_ROLES & {attributes.get("role")}
        # A header inside <article> or <main> contains the title, so it is not boilerplate.
        return bool(
            markers - {"header"}
            if self._open_tags["article"] or self._open_tags["main"]
            else markers
        )

    def _end(
        self,
        tags: set[str] | frozenset[str],
        boundary_tags: set[str] | frozenset[str] = frozenset(),
    ) -> bool:
        """Close the innermost open element in `tags`, stopping at `boundary_tags`. Return whether one was closed."""
        if any(self._open_tags[tag] for tag in tags):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in tags:
                    self._close_from(depth)
                    return True
                if self._open[depth].tag in boundary_tags:
                    break
        return False

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag not in INLINE_TAGS and not element.is_unseen:
                self._pieces.append((" ", self.body))
            element.end_piece = len(self._pieces)

    def _add_up(self) -> None:
        for element in reversed(self.elements[1:]):
            if not element.is_unseen:
                parent = element.parent
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.tags += element.tags + (element.tag != "#text")
                parent.links += element.links + (element.tag == "a")
                parent.holds_title |= element.holds_title
        for element in self.elements[1:]:
            # Ignore boilerplate markers on a container with the title if it is <article>, <main> or most of the text.
            is_main = (
                element.tag in ("article", "main")
                or 2 * element.chars > self.body.chars
            )
            is_content_wrapper = (
                element.holds_title and element.is_container and is_main
            )
            is_marked_boilerplate = element.is_furniture and not is_content_wrapper
            element.is_furniture = (
                element.parent.is_furniture or is_marked_boilerplate or element.is_menu
            )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _DISPLAY_NONE_PATTERN.search(attributes.get("style", ""))
    )
