"""Reading offer cards out of stored result pages.

A small per-page helper that runs inside Spark tasks (see
``flatscope.operators.extract``): each page becomes a light element tree, read
by the standard library's ``html.parser`` unless its markup is plain, and the
portal's configured CSS selectors pick the cards, their fields, their links and
the pager labels.

Tree rules, chosen to read real-world listing pages the way the crawler's
parser did: void elements never hold children; an end tag closes the most
recent open element of its name and everything opened inside it, and is
ignored when no such element is open; text inside ``script`` and ``style``
is raw text, never markup, and is not part of an element's text; comments
are dropped; entities in text and attribute values are decoded; a repeated
attribute keeps its last value.

Selectors are the simple forms used in portal configuration: a tag, optional
``.class`` tokens (each must be one of the element's class tokens), an
optional ``[attr="value"]`` exact attribute match, and a space between
compound selectors meaning "the first match inside the first match".
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# HTML elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
     "source", "track", "wbr"]
)
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])


class Node:
    __slots__ = ("tag", "attrs", "children", "raw")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.raw = tag in RAW_TEXT_ELEMENTS

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def _node(self, tag, attrs):
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        node = Node(tag, values)
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._node(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._node(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def parse_marked_section(self, i, report=1):
        """A section such as ``<![x[y]]>`` is a comment that ends at the next ``>``, as in browsers."""
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data):
        self.stack[-1].children.append(data)


_ATTRIBUTES = re.compile(r'[ \t\r\n]+([a-zA-Z][a-zA-Z0-9_:.-]*)(?:="([^"]*)")?')
# Text, then a start tag (name, attributes, slash), an end tag (name), or a doctype or comment.
_PLAIN = re.compile(
    r'([^<]*)<(?:([a-zA-Z][a-zA-Z0-9-]*)((?:[ \t\r\n]+[a-zA-Z][a-zA-Z0-9_:.-]*(?:="[^"]*")?)*)[ \t\r\n]*(/?)>'
    r'|/([a-zA-Z][a-zA-Z0-9-]*)>|!(?:DOCTYPE [^<>]*|--[^->]*--)>)')


def _parse_plain(html: str) -> Node | None:
    """The tree of a page with nothing but plainly written markup; None for any other page.

    Most pages are printed by programs and have quoted attributes and whole
    tags, which one expression reads several times faster than ``html.parser``.
    """
    root = Node("#document", {})
    stack = [root]
    at = 0
    while m := _PLAIN.match(html, at):
        text, tag, attrs, closed, ended = m.groups()
        at = m.end()
        if text:
            stack[-1].children.append(unescape(text) if "&" in text else text)
        if tag:
            tag = tag.lower()
            values = {name.lower(): value for name, value in _ATTRIBUTES.findall(attrs)} if attrs else {}
            if "&" in attrs:
                values = {name: unescape(value) for name, value in values.items()}
            node = Node(tag, values)
            stack[-1].children.append(node)
            if closed or tag in VOID_ELEMENTS:
                continue
            stack.append(node)
            if node.raw:
                end = html.find("</", at)
                if not html.startswith(f"</{tag}>", end) or html.find("<!--", at, end) >= 0:
                    return None
                if end > at:
                    node.children.append(html[at:end])
                at = end
        elif ended:
            ended = ended.lower()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == ended:
                    del stack[i:]
                    break
    if html.find("<", at) >= 0:
        return None
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    return root


def _parse_any(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse(html: str) -> Node:
    return _parse_plain(html) or _parse_any(html)


_COMPOUND = re.compile(r'^([A-Za-z][A-Za-z0-9-]*)?((?:\.[A-Za-z0-9_-]+)*)(?:\[([A-Za-z_:-]+)="([^"]*)"\])?$')


def parse_selector(selector: str) -> list[tuple[str | None, tuple[str, ...], tuple[str, str] | None]]:
    """'div.a.b span' -> [(tag, classes, exact_attr), ...]."""
    steps = []
    for part in re.findall(r"(?:\[[^\]]*\]|[^\s\[])+", selector):
        m = _COMPOUND.match(part)
        if not m:
            raise ValueError(f"unsupported selector: {selector!r}")
        tag, classes, attr, value = m.groups()
        steps.append((tag.lower() if tag else None,
                      tuple(c for c in classes.split(".") if c),
                      (attr, value) if attr else None))
    return steps


def _matches(node: Node, step) -> bool:
    tag, classes, exact = step
    if tag is not None and node.tag != tag:
        return False
    if classes:
        have = node.classes()
        if any(c not in have for c in classes):
            return False
    if exact is not None and node.attrs.get(exact[0]) != exact[1]:
        return False
    return True


def _descendants(node: Node):
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, Node):
            yield child
            stack.extend(reversed(child.children))


def marks(html: str) -> list[str]:
    """The page's element names, and its element names with each of their class tokens, once each and sorted."""
    found = set()
    for node in _descendants(parse(html)):
        found.add(node.tag)
        found.update(f"{node.tag} {token}" for token in node.classes())
    return sorted(found)


def find_first(node: Node, steps) -> Node | None:
    for step in steps:
        node = next((d for d in _descendants(node) if _matches(d, step)), None)
        if node is None:
            return None
    return node


def find_all(node: Node, step) -> list[Node]:
    return [d for d in _descendants(node) if _matches(d, step)]


def text_of(node: Node) -> str:
    """All text inside the element, joined with no separator; raw script/style text excluded."""
    parts = []
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            parts.append(child)
        elif not child.raw:
            stack.extend(reversed(child.children))
    return "".join(parts)


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(s: str) -> str:
    return _escape_text(s).replace('"', "&quot;")


def serialize(node: Node) -> str:
    """The element's own markup; parsing it again gives the same element."""
    out = []
    waiting: list[Node | str] = [node]  # elements to print, and finished text
    while waiting:
        n = waiting.pop()
        if isinstance(n, str):
            out.append(n)
            continue
        attrs = "".join(f' {k}="{_escape_attr(v)}"' for k, v in n.attrs.items())
        out.append(f"<{n.tag}{attrs}>")
        if n.tag not in VOID_ELEMENTS:
            waiting.append(f"</{n.tag}>")
            waiting += [c if n.raw or isinstance(c, Node) else _escape_text(c) for c in reversed(n.children)]
    return "".join(out)


def link_text(anchor: Node | None) -> str | None:
    """The anchor's href with '&', '<' and '>' re-escaped; null without a non-empty href."""
    if anchor is None:
        return None
    href = anchor.attrs.get("href")
    if not href:
        return None
    return _escape_text(href)


class CardReader:
    """One portal's selectors, compiled once per task."""

    FIELDS = ("title", "price_text", "location_text", "date_text", "area_text")

    def __init__(self, card, title, price, location, date, area, link, pager):
        def compile_(selector):
            return parse_selector(selector) if selector else None

        self.card = parse_selector(card)[-1] if card else None
        self.fields = [compile_(title), compile_(price), compile_(location), compile_(date), compile_(area)]
        self.link = compile_(link)
        self.pager = parse_selector(pager)[-1] if pager else None

    def cards(self, root: Node) -> list[Node]:
        return find_all(root, self.card) if self.card else []

    def fields_of(self, card: Node) -> list[str | None]:
        values = []
        for steps in self.fields:
            found = find_first(card, steps) if steps else None
            values.append(None if found is None else text_of(found).strip())
        return values

    def href_of(self, card: Node) -> str | None:
        return link_text(find_first(card, self.link)) if self.link else None

    def pager_labels(self, root: Node) -> list[str]:
        return [text_of(a).strip() for a in find_all(root, self.pager)] if self.pager else []
