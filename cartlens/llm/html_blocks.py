"""Parse HTML, including malformed markup, into visible text blocks and their tag paths."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by how they affect text flow.
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADINGS | _name_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul"
)
_BREAK_TAGS = _name_set("br hr")
_WRAPPER_TAGS = _name_set("ins small span")
_FORMATTING_TAGS = _name_set("b big code em font i nobr s strike strong tt u")
_NO_SPLIT_TAGS = HEADINGS | {"pre"}
_IGNORED_TAGS = _name_set(
    "area base body col embed head html img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _name_set("iframe noembed noframes noscript script style textarea title")
}
# Tags, roles and microdata properties that mark an element as the article container.
_ARTICLE_MARKERS = _name_set("article articleBody main")
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    **dict.fromkeys(["dd", "dt"], _name_set("dd dt")),
    **dict.fromkeys(["td", "th"], _name_set("td th")),
    "tr": _name_set("td th tr"),
    **dict.fromkeys(["tbody", "tfoot"], _name_set("td th tr tbody thead")),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
           | !(?=--) .*? (?: --> | \Z )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# A trailing slash in an unquoted attribute value is part of the value.
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class TagPath:
    """A path shared by all block elements with the same sequence of tags and classes from the root.

    Inline wrappers with attributes and custom elements also add path segments, with ``inline_in`` set to
    the enclosing block. If all of a block's text is in such elements, it goes to the one with the most text.
    """

    parent: "TagPath | None"
    tag: str
    names: str
    declares_article: bool = False
    inline_in: "TagPath | None" = None
    elements: int = 0

    @property
    def box(self) -> "TagPath":
        """The path of the nearest block element, which may be this one."""
        return self.inline_in or self


class Block(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page, with blocks in document order and parent paths listed before their children."""

    paths: list[TagPath]
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


def parse_page(source: str) -> Page:
    """Split a page into text blocks at block elements and line breaks, in linear time.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments, form controls
    and hidden elements are skipped. Unclosed elements close with their parent or at the end of the page.
    Misnested end tags of formatting elements, such as bold or italic, are ignored.
    """
    parser = _PageParser()
    position = 0
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            parser.text(source[position : markup.start()])
        position = markup.end()
        closing, tag, raw_attrs = markup.groups("")
        tag = tag.lower()
        if not tag or tag in _IGNORED_TAGS:
            continue
        if tag in _BREAK_TAGS:
            parser.end_block()
        elif closing:
            parser.close(tag)
        elif (
            _SELF_CLOSING.search(raw_attrs[-2:])
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            continue
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(source, position).start()
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _decode_entities(source[markup.end() : position]).split()
                )
        else:
            parser.open(tag, raw_attrs)
    parser.text(source[position:])
    parser.end_block()
    return parser.page


class _Element(NamedTuple):
    tag: str
    path: TagPath
    linked: bool
    hidden: bool


class _PageParser:
    def __init__(self) -> None:
        root = TagPath(None, "body", "", elements=1)
        self.page = Page([root])
        self._stack = [_Element("", root, False, False)]
        self._open_tags = Counter()
        self._paths = {}
        self._parts = []
        self._link_chars = 0
        self._holders = Counter()

    def text(self, raw: str) -> None:
        element = self._stack[-1]
        if not element.hidden:
            self._parts.append(_decode_entities(raw))
            if char_count := len(self._parts[-1].strip()):
                self._holders[element.path] += char_count
            if element.linked:
                self._link_chars += len(self._parts[-1])

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                block_path = self._stack[-1].path.box
                path = (
                    block_path
                    if block_path in self._holders
                    else max(self._holders, key=self._holders.get)
                )
                self.page.blocks.append(
                    Block(path, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0
            self._holders.clear()

    def open(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self._stack[-1].path.box.tag) == "p"
                or open_tag in HEADINGS
                or open_tag in tags_to_close
            ):
                self.close(open_tag)
        elif tag == "a":
            self.close(tag)
        _, path, in_link, hidden = self._stack[-1]
        if (
            tag in _BLOCK_TAGS
            or ("-" in tag or tag in _WRAPPER_TAGS and attrs)
            and path.box.tag not in _NO_SPLIT_TAGS
        ):
            path = self._step(path, tag, attrs)
        hidden = hidden or tag in _INVISIBLE_TAGS or "hidden" in attrs
        hidden = (
            hidden or "style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"]))
        )
        if tag in _FORMATTING_TAGS and not hidden:
            return
        self._stack.append(
            _Element(tag, path, in_link or tag == "a" and "href" in attrs, hidden)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1

    def _step(self, parent: TagPath, tag: str, attrs: dict[str, str]) -> TagPath:
        """Get or create a child path, stripping digits from names so that numbered elements share a path."""
        names = " ".join(
            attrs[name] for name in ("class", "id", "role") if name in attrs
        )
        declares_article = not _ARTICLE_MARKERS.isdisjoint(
            (tag, attrs.get("role"), attrs.get("itemprop"))
        )
        path_key = parent, tag, names and _DIGITS.sub("", names), declares_article
        if path_key not in self._paths:
            self._paths[path_key] = TagPath(
                *path_key, inline_in=None if tag in _BLOCK_TAGS else parent.box
            )
            self.page.paths.append(self._paths[path_key])
        self._paths[path_key].elements += 1
        return self._paths[path_key]


def _decode_entities(raw: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub("�", raw)) if "&" in raw else raw
