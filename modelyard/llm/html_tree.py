"""A lenient HTML parser that builds an element tree from any text, in linear time and without recursion."""

import re
from collections import Counter
from html import unescape

# Elements whose content is not markup and is never rendered as text.
RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|xmp"
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that begin a new line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Document-level wrapper elements, all represented by the root of the tree.
DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes, because their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
MARKUP_PATTERN = re.compile(
    rf"""<(?: ({RAW_TEXT_TAGS}) (?=[\s/>]) .*? (?: </\1 [^>]*+ >? | \Z )
            | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+) >?
            | !-- .*? (?: --> | \Z )
            | [!?/] [^>]*+ >?
            | \Z )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """A tree node. ``children`` holds elements and decoded text; ``block`` is the nearest enclosing block's tag."""

    __slots__ = ("tag", "attributes", "parent", "block", "children", "number")

    def __init__(self, tag: str, attributes: str, parent: "Element | None", index: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.number = index
        self.block = parent.block if parent and tag not in BLOCK_TAGS else tag
        self.children: list[Element | str] = []


class _TreeBuilder:
    def __init__(self, kind: type[Element]):
        self.kind = kind
        self.current = kind("body", "", None, 0)
        self.elements = [self.current]
        self.open_tags = Counter()

    def close(self, tag: str) -> None:
        open_count = self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.close("a")
        elif tag in BLOCK_TAGS and tag != "br":
            while (
                self.current.block == "p"
                or self.current.block in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self.current.block)
        element = self.kind(tag, attributes, self.current, len(self.elements))
        self.current.children.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self.current = element
            self.open_tags[tag] += 1


def _decode_entities(text: str) -> str:
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def parse(html: str, kind: type[Element] = Element) -> list[Element]:
    """Return all elements in document order, root first. Unmatched end tags are ignored; missing ones are implied."""
    builder, offset = _TreeBuilder(kind), 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            builder.current.children.append(
                _decode_entities(html[offset : match.start()])
            )
        offset, (_, is_end_tag, tag, attributes) = match.end(), match.groups()
        if not tag or (tag := tag.lower()) in DOCUMENT_TAGS:
            continue
        if is_end_tag:
            builder.close(tag)
        else:
            builder.open(tag, attributes)
    builder.current.children.append(_decode_entities(html[offset:]))
    return builder.elements
