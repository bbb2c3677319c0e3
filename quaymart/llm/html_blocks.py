"""Parse HTML into text blocks, each with its position in the tree of block-level elements."""

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _tag_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video"
)
_BOILERPLATE_TAGS = _tag_set("aside dialog footer menu nav search")
_BLOCK_TAGS = (
    HEADING_TAGS
    | _BOILERPLATE_TAGS
    | _tag_set(
        "address article blockquote caption center dd details dir div dl dt fieldset figcaption figure form header hgroup "
        "hr legend li main ol p pre section summary table tbody td tfoot th thead tr ul"
    )
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _tag_set("li"),
    "dd": _tag_set("dd dt"),
    "dt": _tag_set("dd dt"),
    "td": _tag_set("td th"),
    "th": _tag_set("td th"),
    "tr": _tag_set("td th tr"),
}
# Tokens in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAMES = _tag_set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies reply share sharing sidebar "
    "social sponsor sponsored subscribe"
)
# An h1 followed by at least this many blocks is treated as an article title rather than a site title.
_BLOCKS_UNDER_TITLE = 3
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the text blocks from index `first` to `stop` (exclusive).

    Elements with the same sequence of tags and classes from the root share a `path` ID. `furniture` is the number of
    boilerplate elements (menus, footers, etc.) on that path. `article` is the nearest enclosing article, and `in_main`
    indicates whether the element is inside the page's declared main region.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    path: int = 0
    depth: int = 0
    first: int = 0
    stop: int = 0
    furniture: int = 0
    article: "Element | None" = None
    in_main: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    try:
        parser.feed(html)
        parser.close()
    except (AssertionError, ValueError):
        # HTMLParser raises on unknown marked sections and overlong numeric character references. Sanitise and retry.
        return parse_blocks(
            re.sub(
                r"<!\[|&#\d{9,}",
                lambda match: "<!" if match[0] == "<![" else "&#0",
                html,
            )
        )
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        # Entries are (element, is boilerplate by tag, is likely boilerplate by name).
        self._elements: list[tuple[Element, bool, bool]] = []
        self._paths: dict[tuple[int, str, str], int] = {}
        # Stack of open tags: (tag, its own or enclosing block element, whether its text is hidden).
        self._open = [("", Element(""), False)]
        self._open_tags = Counter[str]()
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            return
        _, element, hidden = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hidden = hidden or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            element = self._child(element, tag, attributes)
        elif tag == "a" and "href" not in attributes:
            return
        self._open.append((tag, element, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
                self._open[-1][1].stop = len(self.blocks)
            closed_tag, *_ = self._open.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := b" ".join("".join(self._parts).encode().split()).decode().strip():
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), self._open[-1][1])
            )
        self._parts, self._linked = [], 0

    def finish(self) -> list[Block]:
        """Close open tags and mark boilerplate, ignoring form and name hints on elements that wrap an article."""
        self._end_block()
        while len(self._open) > 1:
            self.handle_endtag(self._open[-1][0])
        titles = [
            index
            for index, block in enumerate(self.blocks)
            if block.element.tag == "h1"
        ]
        for element, is_boilerplate, likely_boilerplate in self._elements:
            has_title = bisect_left(titles, element.first) < bisect_left(
                titles, element.stop - _BLOCKS_UNDER_TITLE
            )
            element.furniture = element.parent.furniture + (
                is_boilerplate or (likely_boilerplate and not has_title)
            )
        return self.blocks

    def _end_implied(self, tag: str) -> None:
        while (
            open_tag := self._open[-1][1].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(open_tag)

    def _child(self, parent: Element, tag: str, attributes: dict[str, str]) -> Element:
        label = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        names = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(label)]
        classes = attributes.get("class", "")
        tag_and_role = (tag, attributes.get("role"))
        path = self._paths.setdefault((parent.path, tag, classes), len(self._paths) + 1)
        child = Element(tag, classes, parent, path, parent.depth + 1, len(self.blocks))
        child.article = child if "article" in tag_and_role else parent.article
        child.in_main = parent.in_main or "main" in tag_and_role
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag == "header" and not parent.article
        )
        likely_boilerplate = tag == "form" or not _BOILERPLATE_NAMES.isdisjoint(names)
        self._elements.append(
            (
                child,
                is_boilerplate,
                likely_boilerplate or ("header" in names and not parent.article),
            )
        )
        return child


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
