"""Parse HTML into leaves: runs of visible text between block boundaries, each with its position in the DOM tree."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from tallyward.llm.extraction.layouts import AD_NAMES, KNOWN_NAMES, KNOWN_TAGS

# Element categories from the HTML standard.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_ROOT_TAGS = frozenset("html head body".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTROL_TAGS = frozenset(
    "button label object audio video canvas output meter progress".split()
)
_NON_CONTENT_TAGS = "script|style|title|textarea|noscript|template|svg|iframe|select"
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *_HEADING_TAGS], _HEADING_TAGS),
}
_EMPTY_INLINE_TAGS = frozenset(["img", "source", "wbr"])
# Once a path reaches this size, only known names are added. Otherwise the cost would be quadratic in nesting depth.
_PATH_SIZE_LIMIT = 256

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |({_NON_CONTENT_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
# Modifier classes such as "has-sidebar" describe an element's surroundings, not the element itself.
_MODIFIER_RE = re.compile(r"\b(?:has|with|without|no)[-_]\S*")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ANCHOR_LINK_RE = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)

HIDDEN_MARKER = "[hidden]"
_INFORMATIVE_NAMES = KNOWN_NAMES | KNOWN_TAGS | {HIDDEN_MARKER}
_SEPARATE_LEAF_NAMES = AD_NAMES | {HIDDEN_MARKER}


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``path`` holds the tags (as ``<tag>``) and name tokens of the element and its ancestors."""

    tag: str
    parent: "Element | None"
    depth: int
    path: frozenset[str]
    characters: int = 0
    linked: int = 0
    open_namesakes: int = 0


@dataclass(slots=True)
class Leaf:
    """A run of text and its position in the DOM tree.

    ``joins_previous`` and ``joins_headline`` are the depths of the lowest common ancestor with the previous leaf and
    with the headline leaf, respectively.

    An inline element that is hidden or named as an ad becomes a separate leaf. ``spacing`` therefore records whether a
    block boundary or whitespace separates the leaf from the previous one, and whether its raw text had leading and
    trailing whitespace.
    """

    text: str
    linked: int
    element: Element
    path: frozenset[str]
    joins_previous: int
    joins_headline: int
    headline_depth: int
    spacing: tuple[bool, bool, bool]


def parse_leaves(page: str) -> list[Leaf]:
    """Return the page's leaves in order, with HTML entities decoded and whitespace collapsed. Accepts any string."""
    builder = _TreeBuilder()
    parts = _MARKUP_RE.split(page.removeprefix("\ufeff"))
    builder.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finished()


def text_of(leaves: list[Leaf], kept: Iterable[bool]) -> str:
    """Join the ``kept`` leaves in order, with one space wherever a block boundary or whitespace separates them."""
    parts, needs_space = [], False
    for leaf, is_kept in zip(leaves, kept):
        is_separated, has_leading_space, has_trailing_space = leaf.spacing
        needs_space |= is_separated
        if is_kept:
            parts += (
                [" ", leaf.text]
                if parts and (needs_space or has_leading_space)
                else [leaf.text]
            )
            needs_space = has_trailing_space
    return "".join(parts)


class _TreeBuilder:
    def __init__(self) -> None:
        self._leaves: list[Leaf] = []
        self._open = Element("body", None, 0, frozenset())
        self._blocks = ["body"]
        self._open_tags = Counter()
        self._parted = True
        self._texts: list[str] = []
        self._wrappers: set[str] = set()
        self._in_link, self._linked = False, 0
        self._joins_previous = self._joins_headline = self._headline_depth = 0

    def add_text(self, text: str) -> None:
        if self._texts or text.strip():
            self._texts.append(html.unescape(text) if "&" in text else text)
            self._linked += len(text.strip()) if self._in_link else 0
        else:
            self._parted = True

    def start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._start_inline(tag, attributes)
        elif tag == "br":
            self.add_text(" ")
        else:
            self._close_leaf()
            self._parted = True
            if tag not in _VOID_TAGS and tag not in _ROOT_TAGS:
                tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
                while self._blocks[-1] in tags_to_close or (
                    self._blocks[-1] == "p" and tag not in _CONTROL_TAGS
                ):
                    self._close_element()
                self._open_element(
                    tag,
                    [
                        *_extract_element_names(tag, attributes),
                        *(tag.split("-") if "-" in tag else ()),
                    ],
                )

    def end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link = self._in_link and tag != "a"
            if not self._texts:
                self._wrappers.clear()
            if tag == self._open.tag and self._open.open_namesakes:
                self._open.open_namesakes -= 1
            elif tag == self._open.tag:
                self._close_leaf()
                self._close_element()
            return
        self._close_leaf()
        self._parted, matching_tags = True, (
            _HEADING_TAGS if tag in _HEADING_TAGS else (tag,)
        )
        if any(map(self._open_tags.get, matching_tags)):
            while self._close_element().tag not in matching_tags:
                pass

    def finished(self) -> list[Leaf]:
        self._close_leaf()
        while self._open.parent:
            self._close_element()
        return self._leaves

    def _start_inline(self, tag: str, attributes: str) -> None:
        if tag in _EMPTY_INLINE_TAGS:
            return
        names = _extract_element_names(tag, attributes)
        if _SEPARATE_LEAF_NAMES.isdisjoint(names):
            self._open.open_namesakes += tag == self._open.tag
            if not self._texts:
                self._wrappers |= {f"<{tag}>", *names}
        else:
            self._close_leaf()
            self._open_element(tag, names)
        if tag == "a" and "href" in attributes.lower():
            # An in-page anchor in a heading is a permalink rather than navigation, so it does not count as link text.
            self._in_link |= not (
                self._blocks[-1] in _HEADING_TAGS and _ANCHOR_LINK_RE.search(attributes)
            )

    def _open_element(self, tag: str, names: list[str]) -> None:
        path = self._open.path
        tokens = {f"<{tag}>", *names}
        tokens = tokens if len(path) < _PATH_SIZE_LIMIT else tokens & _INFORMATIVE_NAMES
        self._open = Element(
            tag,
            self._open,
            self._open.depth + 1,
            path if tokens <= path else path | tokens,
        )
        self._open_tags[tag] += 1
        if tag not in _INLINE_TAGS:
            self._blocks.append(tag)

    def _close_leaf(self) -> None:
        if not self._texts:
            return
        raw_text = "".join(self._texts)
        if text := " ".join(raw_text.split()):
            element = self._open
            link_chars = min(self._linked, len(text))
            if element.tag == "h1":
                self._joins_headline = self._headline_depth = element.depth
            path = element.path | self._wrappers if self._wrappers else element.path
            depths = self._joins_previous, self._joins_headline, self._headline_depth
            spacing = self._parted, raw_text[0].isspace(), raw_text[-1].isspace()
            self._leaves.append(Leaf(text, link_chars, element, path, *depths, spacing))
            element.characters += len(text)
            element.linked += link_chars
            self._joins_previous = element.depth
        self._texts, self._wrappers, self._linked, self._parted = [], set(), 0, not text

    def _close_element(self) -> Element:
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        if closed.tag not in _INLINE_TAGS:
            self._blocks.pop()
        self._open.characters += closed.characters
        self._open.linked += closed.linked
        self._in_link = False
        self._joins_previous = min(self._joins_previous, self._open.depth)
        self._joins_headline = min(self._joins_headline, self._open.depth)
        return closed


def _extract_element_names(tag: str, attributes: str) -> list[str]:
    """Return the tokens in an element's naming attributes (class, id, role, etc.), plus ``HIDDEN_MARKER`` if hidden.

    The id of a section or heading is usually a topic slug such as "legal-background", so it is included only if all
    of its tokens are known names.
    """
    names = []
    for attribute, value in _ATTRIBUTE_RE.findall(attributes) if attributes else ():
        attribute = attribute.lower()
        if attribute in _NAMING_ATTRIBUTES:
            tokens = [
                token.lower()
                for token in _NAME_PART_RE.findall(_MODIFIER_RE.sub("", value))
            ]
            is_slug = (
                attribute == "id"
                and (tag == "section" or tag in _HEADING_TAGS)
                and not KNOWN_NAMES.issuperset(tokens)
            )
            names += [] if is_slug else tokens
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE_RE.search(value)
        ):
            names.append(HIDDEN_MARKER)
    return names
