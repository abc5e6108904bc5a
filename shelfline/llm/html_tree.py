"""Parse a page into a tree of visible elements, inferring the tags that HTML allows authors to omit."""

import html
import re
from collections.abc import Collection
from dataclasses import dataclass, field

# Element categories from the HTML standard's parsing and rendering rules.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"ul", "ol", "menu"}
CELLS = {"td", "th"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
PARAGRAPHS = {
    "p",
    "blockquote",
    "dl",
    "figure",
    "hr",
    "pre",
    "table",
    "xmp",
    *HEADINGS,
    *LISTS,
}
BLOCKS = PARAGRAPHS | set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary".split()
)
_TABLE_PARTS = {"caption", "tr", *CELLS, *ROW_GROUPS}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
    "xmp",
}
_UNRENDERED_TAGS = set("audio canvas datalist defs desc rp template video".split()) | (
    _RAW_TEXT_TAGS - {"textarea", "xmp"}
)
_SCOPE_TAGS = {"button", "caption", "object", "table", "template", *CELLS}
_STRUCTURAL_TAGS = {"html", "head", "body", "colgroup"}

# Start tag -> (tags it closes, scope boundaries). The innermost open match is closed unless a boundary comes first.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS | _SCOPE_TAGS),
    "li": ({"li"}, LISTS | _SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "table": ({"table"}, {"caption", *CELLS}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl", *_SCOPE_TAGS})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS | _SCOPE_TAGS)),
}

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
MAX_DEPTH = 128

# Matches a comment, tag or declaration. Each may extend to the end of the input, so text is never scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes, inline style properties, and child elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    shows_text: bool = True


def parse_page(page: str) -> tuple[Element, str | None]:
    """Return the page's body element with all visible content, and its title or None if it has no title."""
    builder, title, position = _TreeBuilder(), None, 0
    while markup := _MARKUP_PATTERN.search(page, position):
        builder.text(html.unescape(page[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _STRUCTURAL_TAGS:
            continue
        if markup["slash"]:
            builder.end(tag)
            continue
        builder.start(tag, markup["rest"])
        if markup["rest"].endswith("/") and builder.is_open({"svg", "math"}):
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(page, position)
                .start()
            )
            content = page[position:end]
            if tag == "title" and title is None and not builder.is_open({"svg"}):
                title = " ".join(html.unescape(content).split())
            builder.text(html.unescape(content) if tag == "textarea" else content)
            position = end
    builder.text(html.unescape(page[position:]))
    return builder.body, title


class _TreeBuilder:
    """Maintains the stack of open elements. Hidden elements are pushed and popped but never attached to the tree."""

    def __init__(self) -> None:
        self.body = Element("body")
        self._open = [self.body]

    def is_open(self, tags: Collection[str]) -> bool:
        return self._depth_of(tags, ()) > 0

    def text(self, content: str) -> None:
        if content and self._open[-1].shows_text and not _is_collapsed(self._open[-1]):
            self._open[-1].children.append(content)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PARTS and not self._enter_table(tag):
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self._open) > MAX_DEPTH and not _is_hidden(self._open[-1]):
            self._open.pop()
        parent = self._open[-1]
        element = _element(tag, attributes)
        visibility = element.style.get("visibility")
        element.shows_text = visibility == "visible" or (
            parent.shows_text and visibility not in ("hidden", "collapse")
        )
        if not _is_hidden(element) and (tag == "summary" or not _is_collapsed(parent)):
            parent.children.append(element)
        if tag not in _VOID_TAGS and len(self._open) <= MAX_DEPTH:
            self._open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._depth_of({"p"}, _SCOPE_TAGS)):
            self.start(tag)
        if self._open[-1].tag == tag:
            self._open.pop()
        elif tag in _TABLE_PARTS or tag in ("table", "template"):
            self._close({tag}, {"table", "template"})
        elif tag in BLOCKS or tag in _SCOPE_TAGS or tag in _UNRENDERED_TAGS:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPE_TAGS | LISTS if tag == "li" else _SCOPE_TAGS,
            )
        elif depth := self._depth_of({tag}, _SCOPE_TAGS):
            # Close the inline element but leave any block elements nested inside it open.
            self._open[depth:] = [
                element for element in self._open[depth:] if element.tag in BLOCKS
            ]

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to this table tag's parent, opening a row if a cell needs one. Return False outside tables."""
        parents = (
            {"table", "tr", *ROW_GROUPS}
            if tag in CELLS
            else {"table", *ROW_GROUPS} if tag == "tr" else {"table"}
        )
        if depth := self._depth_of(parents, {"template"}):
            del self._open[depth + 1 :]
            if tag in CELLS and self._open[-1].tag != "tr":
                self.start("tr")
        return depth > 0

    def _close(self, tags: Collection[str], scope_tags: Collection[str]) -> None:
        if depth := self._depth_of(tags, scope_tags):
            del self._open[depth:]

    def _depth_of(self, tags: Collection[str], scope_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none. Stop searching at ``scope_tags``."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return 0


def _element(tag: str, attributes: str) -> Element:
    element = Element(tag)
    for name, *value in _ATTRIBUTE_PATTERN.findall(attributes):
        element.attributes.setdefault(name.lower(), "".join(value))
    for declaration in (
        element.attributes.get("style", "").lower().replace("!important", "").split(";")
    ):
        name, colon, value = declaration.partition(":")
        if colon:
            element.style[name.strip()] = value.strip()
    return element


def _is_hidden(element: Element) -> bool:
    if element.tag in _UNRENDERED_TAGS or element.style.get("display") == "none":
        return True
    return "hidden" in element.attributes or (
        element.tag == "dialog" and "open" not in element.attributes
    )


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
