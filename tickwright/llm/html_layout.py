"""Single-pass HTML parser that splits a page into text blocks and their containers, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

# Raw text elements, whose content is not markup and is never rendered as part of an article.
RAW_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article center div form main section td".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup li menu
    nav ol p pre summary table th tr ul""".split()
)
# Elements with optional end tags: maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe""".split()
)

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW_TAGS})(?=[\s>])[^>]*+(?<!/)(?:>.*?(?:</(?P=raw)\b[^>]*+>|\Z)|\Z)|<[!?][^>]*+>?"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes that describe a page's state or topic rather than an element's role in the template.
TRANSIENT_CLASS = re.compile(
    r"(?:has|is|no|with|tag|category|author)[-_]|(?:active|current|odd|even|first|last)$"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NUMBERED_TOKEN = re.compile(r"(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose text is the page's `blocks[first:stop]`. Fields after `first` include its descendants."""

    tag: str
    step: str
    path: int
    parent: "Element | None"
    is_furniture: bool
    first: int
    stop: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_landmark: bool = False

    def ancestry(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        chain = [self]
        while chain[-1].parent:
            chain.append(chain[-1].parent)
        return chain


@dataclass(slots=True)
class Block:
    """A paragraph, heading or other run of text, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


def _classify_element(tag: str, raw_attributes: str) -> tuple[str, bool]:
    """Return an element's path step (its tag and stable classes, with numbers masked) and whether it is boilerplate."""
    if not raw_attributes:
        return tag, tag in BOILERPLATE_TAGS
    attributes = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE.findall(raw_attributes)
    }
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not TRANSIENT_CLASS.match(name)
    ]
    # Ignore heading IDs: they repeat the heading text, so they can contain any word.
    names = [
        *classes,
        attributes.get("role", ""),
        "" if tag in HEADING_TAGS else attributes.get("id", ""),
    ]
    has_boilerplate_name = any(
        word.lower() in BOILERPLATE_WORDS for word in NAME_WORD.findall(" ".join(names))
    )
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(INVISIBLE_STYLE.search(attributes.get("style", "")))
    )
    step = ".".join(
        [tag, *sorted({NUMBERED_TOKEN.sub("#", name.lower()) for name in classes})]
    )
    return step, tag in BOILERPLATE_TAGS or has_boilerplate_name or is_hidden


class Layout:
    """The `blocks` and `elements` of a parsed page, both in document order. The first element represents the body."""

    def __init__(self, html: str):
        self.elements = [Element("body", "body", 0, None, False, 0)]
        self.blocks: list[Block] = []
        self._open = list(self.elements)
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._muted = 0
        position = 0
        for match in MARKUP.finditer(html):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            if tag := match["tag"]:
                (
                    self._end(tag.lower())
                    if match["end"]
                    else self._start(tag.lower(), match["attributes"])
                )
        self._text(html[position:])
        self._flush()
        while self._open:
            self._pop()

    def _text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(text := unescape(text))
            if self._open_tags["a"]:
                self._link_chars += len(text.strip())

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1]
            self.blocks.append(Block(text, min(self._link_chars, len(text)), element))
            element.chars += len(text)
            element.link_chars += self.blocks[-1].link_chars
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._flush()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        if tag in BLOCK_TAGS:
            self._end("p")
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif tag == "a":
            self._end("a")
        step, is_boilerplate = _classify_element(tag, attributes)
        # Inside a code block, a class such as "comment" is only syntax highlighting.
        is_boilerplate &= not (self._open_tags["pre"] or self._open_tags["code"])
        parent = self._open[-1]
        path = (
            xxhash.xxh64_intdigest(step, parent.path) >> 1
            if tag in BLOCK_TAGS
            else parent.path
        )
        element = Element(tag, step, path, parent, is_boilerplate, len(self.blocks))
        element.links, element.has_landmark = int(tag == "a"), tag in ("h1", "main")
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._muted += is_boilerplate and tag not in BLOCK_TAGS

    def _end(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._pop()

    def _pop(self) -> None:
        element = self._open[-1]
        if element.tag in BLOCK_TAGS:
            self._flush()
        elif element.is_furniture:
            # Inline boilerplate text was already skipped, and the surrounding text belongs to the enclosing block.
            self._muted -= 1
            element.is_furniture = False
        self._open.pop()
        self._open_tags[element.tag] -= 1
        element.stop = len(self.blocks)
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.has_landmark |= element.has_landmark
