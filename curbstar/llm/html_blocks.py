"""Parse an HTML page into blocks of visible text, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by rendering and closing behaviour.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_NAMING_ATTRIBUTES = ("class", "id", "role")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = re.compile(r"[0-9]+")
_TRUNCATED_MARKUP = re.compile(r"<(?:[a-zA-Z/!?]|$)")


@dataclass(eq=False, repr=False)
class TagPath:
    """A node in a page's tag-path tree, shared by elements with the same sequence of tags and names from the root."""

    tag: str
    names: str = ""
    parent: "TagPath | None" = None
    children: dict[tuple[str, str], "TagPath"] = field(default_factory=dict)
    elements: int = 0


@dataclass
class Block:
    path: TagPath
    text: str
    link_chars: int


class PageParser(HTMLParser):
    """Collects a page's ``blocks`` and ``paths`` (parents before children). Tolerates unclosed and misnested tags.

    An inline element and its text are skipped if ``is_unwanted`` returns true for its class, id and role.
    """

    def __init__(self, is_unwanted=lambda names: False) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.paths = [TagPath("body", elements=1)]
        self._is_unwanted = is_unwanted
        # Stack of open elements: (tag, path of the nearest block element, whether its text is hidden).
        self._open = [("body", self.paths[0], False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def parse(self, html: str) -> "PageParser":
        # Browsers treat all marked sections as comments, whereas HTMLParser rejects unknown ones.
        self.feed(
            html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").replace("<![", "<! [")
        )
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            self.close()
        self._end_block()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        self._close_implied(tag)
        _, path, is_hidden = self._open[-1]
        names = ""
        if attrs:
            attr_map = {name: value or "" for name, value in attrs}
            if attr_map.get("class", tag) == "section" and not self._is_unwanted(
                attr_map.get("id", "")
            ):
                # Section ids are link anchors; keeping them would give every section a distinct path.
                attr_map.pop("id", None)
            names = _DIGITS.sub(
                "",
                " ".join(
                    attr_map[name] for name in _NAMING_ATTRIBUTES if name in attr_map
                ),
            )
            is_hidden = (
                is_hidden
                or "hidden" in attr_map
                or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
            )
        if tag in BLOCK_TAGS:
            self._end_block()
            if (tag, names) not in path.children:
                path.children[tag, names] = TagPath(tag, names, path)
                self.paths.append(path.children[tag, names])
            path = path.children[tag, names]
            path.elements += 1
        elif names and not (self._open_tags["pre"] or self._open_tags["code"]):
            is_hidden = is_hidden or self._is_unwanted(names)
        self._open.append((tag, path, is_hidden or tag in NON_CONTENT_TAGS))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open[-1][0]
            if closed_tag in BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def _close_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        tags_to_close, boundary_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            nearest_tag = next(
                name
                for name, _, _ in reversed(self._open)
                if name in tags_to_close or name in boundary_tags
            )
            if nearest_tag in tags_to_close:
                self.handle_endtag(nearest_tag)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(Block(self._open[-1][1], text, self._link_chars))
        self._pieces, self._link_chars = [], 0
