"""Parse a web page into a tree of visible block-level elements, with text runs as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML block-level elements.
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements whose content is not part of the page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title video".split()
)
# Void elements have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """A block element, or a ``text`` run with its parent's tag. ``names`` holds tokens from its class, id, etc."""

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()
    text: str = ""
    chars: int = 0
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, root first, with subtree character counts. Malformed HTML is repaired."""
    builder = _TreeBuilder()
    # Browsers treat an unknown marked section as a comment, but older versions of the tokenizer fail on it.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_run()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].chars += node.chars
        nodes[node.parent].link_chars += node.link_chars
    return nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("html", 0, 0)]
        self.current = 0
        # Stack of open elements as (tag, has_node). Descendants of hidden or ignored elements have no node.
        self.open: list[tuple[str, bool]] = [("", True)]
        self.open_tags: Counter[str] = Counter()
        self.run: list[str] = []
        self.run_names: tuple[str, ...] = ()
        self.run_link_chars = 0
        self.link_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self.open[-1][0] == "p" or self.open[-1][0] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close_element()
        is_visible = self.open[-1][1]
        if tag in _VOID_TAGS:
            if is_visible and tag in ("br", "hr"):
                self.end_run()
        elif not is_visible or tag in _IGNORED_TAGS or (attrs and _is_hidden(attrs)):
            self.open_element(tag, False)
        elif tag in _BLOCK_TAGS:
            self.end_run()
            self.nodes.append(
                Node(
                    tag,
                    self.current,
                    self.nodes[self.current].depth + 1,
                    _extract_name_tokens(attrs),
                )
            )
            self.current = len(self.nodes) - 1
            self.open_element(tag, True)
        else:
            if tag == "a" and any(name == "href" for name, _ in attrs):
                self.link_depth = len(self.open)
            if not self.run:
                self.run_names = _extract_name_tokens(attrs) or self.run_names

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self.close_element() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0
        elif tag == "p" and self.open[-1][1]:
            self.end_run()

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] and (self.run or not data.isspace()):
            self.run.append(data)
            if self.link_depth:
                self.run_link_chars += len(data)

    def open_element(self, tag: str, has_node: bool) -> None:
        self.open.append((tag, has_node))
        self.open_tags[tag] += 1

    def close_element(self) -> str:
        tag, has_node = self.open.pop()
        self.open_tags[tag] -= 1
        if has_node:
            self.end_run()
            self.current = self.nodes[self.current].parent
        if self.link_depth > len(self.open):
            self.link_depth = 0
        return tag

    def end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            element = self.nodes[self.current]
            link_chars = min(self.run_link_chars, len(text))
            leaf = Node(
                element.tag,
                self.current,
                element.depth + 1,
                self.run_names,
                text,
                len(text),
                link_chars,
            )
            self.nodes.append(leaf)
        self.run, self.run_names, self.run_link_chars = [], (), 0


def _extract_name_tokens(attrs: list[tuple[str, str | None]]) -> tuple[str, ...]:
    values = [value for name, value in attrs if value and name in _NAMING_ATTRIBUTES]
    return (
        tuple(
            dict.fromkeys(map(str.lower, _NAME_WORD_PATTERN.findall(" ".join(values))))
        )
        if values
        else ()
    )


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and _HIDDEN_STYLE_PATTERN.search(value or ""))
        for name, value in attrs
    )
