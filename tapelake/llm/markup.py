"""Parsing of possibly malformed HTML into text blocks and their enclosing element subtrees, in one linear pass."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import xxhash

# Standard HTML element names, grouped by how they affect text extraction.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header label menu nav select svg template".split()
)
_MAIN_CONTENT_ROLES = ("article", "main")
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsor sponsored subscribe widget".split()
)
# Keywords ignored when matching boilerplate names, since they only describe position or structure.
_LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box button buttons col column container form global icons inner item left "
    "link links list main media mobile page panel post posts primary right secondary section site slot stories top "
    "unit wrap wrapper".split()
)
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.I) for name in _RAW_TEXT
}
_NAME = re.compile("[a-z]+")
_HUGE_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Subtree:
    """An element spanning the blocks ``[first, end)``. Its ``digest`` hashes tags and text, but not attributes.

    ``role`` is ``article``, ``main``, ``chrome`` (boilerplate) or empty.
    """

    tag: str
    role: str
    in_content: bool
    first: int
    end: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class Page:
    """A parsed page: non-empty text ``blocks`` in document order, and the ``subtrees`` containing them, root last."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self._only_links: set[int] = set()
        self._pending: list[str] = []
        self._has_plain_text = False
        self._open: list[tuple[str, bool]] = [("", True)]
        self._open_subtrees = [Subtree("", "", False, 0)]
        self._depth: Counter[str] = Counter()

        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if tag:
                tag = tag.lower()
                if closing:
                    self._end(tag)
                elif tag in _RAW_TEXT:
                    position = (
                        position
                        if attributes.endswith("/")
                        else _RAW_TEXT_END[tag].search(html, position).end()
                    )
                else:
                    self._start(tag, attributes)
        self._text(html[position:])
        self._close("")

    def main_text(
        self, template_indices: Collection[int], candidate_indices: Collection[int] = ()
    ) -> str:
        """Return the text of the ``body`` blocks, excluding the subtrees at ``template_indices``.

        Subtrees at ``candidate_indices`` recur on only a few pages. They are also removed unless they make up most of
        the remaining text, which indicates one article published at several URLs. Template removal never empties an
        explicitly declared article or main element.
        """
        body, is_declared = self.body()
        content = body - self._blocks_in(
            [self.subtrees[index] for index in template_indices]
        )
        unique_content = content - self._blocks_in(
            [self.subtrees[index] for index in candidate_indices]
        )
        content = (
            unique_content
            if 2 * self._length(unique_content) >= self._length(content)
            else content
        )
        return self.text_of(body if is_declared and not content else content)

    def body(self) -> tuple[set[int], bool]:
        """Return the indices of possible main content blocks, and whether the markup explicitly declares them.

        Prefers articles inside the main element, then the longer of the main element and the articles outside it.
        If there are neither, falls back to all blocks except boilerplate and link-only blocks.
        """
        visible = set(range(len(self.blocks))) - self._blocks_in(self._chrome())
        articles, main = (
            visible
            & self._blocks_in([tree for tree in self.subtrees if tree.role == role])
            for role in _MAIN_CONTENT_ROLES
        )
        declared = articles & main or max(main, articles, key=self._length)
        return declared or visible - self._only_links, bool(declared)

    def text_of(self, block_indices: Collection[int]) -> str:
        return " ".join(self.blocks[index] for index in sorted(block_indices))

    def _length(self, block_indices: Collection[int]) -> int:
        return sum(len(self.blocks[index]) for index in block_indices)

    def _chrome(self) -> list[Subtree]:
        """Return boilerplate subtrees, except those wrapping the main block (an article, main element or form with
        most of the page's text). A nested article is treated as a comment unless it spans the entire outer article.
        """
        offsets = [0, *accumulate(map(len, self.blocks))]
        article_spans = {
            (tree.first, tree.end) for tree in self.subtrees if tree.role == "article"
        }
        boilerplate, main_block = [], None
        for tree in self.subtrees:
            has_most_text = 2 * (offsets[tree.end] - offsets[tree.first]) > offsets[-1]
            if has_most_text and (
                tree.role in _MAIN_CONTENT_ROLES
                or tree.tag == "form"
                and not tree.in_content
            ):
                main_block = main_block or tree
            wraps_main_block = main_block and tree.first <= main_block.first
            is_whole_article = (
                tree.tag == "article" and (tree.first, tree.end) in article_spans
            )
            if tree.role == "chrome" and not (wraps_main_block or is_whole_article):
                boilerplate.append(tree)
        return boilerplate

    @staticmethod
    def _blocks_in(subtrees: list[Subtree]) -> set[int]:
        block_indices, max_end = set(), 0
        for start, end in sorted((tree.first, tree.end) for tree in subtrees):
            block_indices.update(range(max(start, max_end), end))
            max_end = max(max_end, end)
        return block_indices

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_HUGE_REFERENCE.sub(r"&#\1", text))
        self._pending.append(text)
        if not self._has_plain_text and not self._depth["a"]:
            self._has_plain_text = any(map(str.isalnum, text))

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                if not self._has_plain_text and any(map(str.isalnum, text)):
                    self._only_links.add(len(self.blocks))
                self.blocks.append(text)
                self._open_subtrees[-1].parts.append(text)
            self._pending, self._has_plain_text = [], False

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID or attributes.endswith(("'/", '"/', " /")) or attributes == "/":
            self._pending.append(" " if tag in ("br", "hr", "p", "div") else "")
            return
        if (
            tag not in _INLINE
            and tag not in ("button", "select", "svg")
            and self._open_subtrees[-1].tag == "p"
        ):
            self._close("p")
        if self._open_subtrees[-1].tag in _CLOSED_BY_SIBLING.get(tag, ()):
            self._close(self._open_subtrees[-1].tag)
        in_content = self._open_subtrees[-1].in_content
        role = (
            "chrome"
            if tag == "article" and self._depth[tag]
            else _classify_element(tag, attributes, in_content)
        )
        is_block = tag not in _INLINE or bool(role)
        if is_block:
            self._end_block()
            self._open_subtrees.append(
                Subtree(
                    tag,
                    role,
                    in_content or role in _MAIN_CONTENT_ROLES,
                    len(self.blocks),
                )
            )
        self._open.append((tag, is_block))
        self._depth[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._depth[tag]:
            if tag in ("p", "br"):
                self._end_block()
        elif tag not in _INLINE or self._open[-1][0] in _INLINE:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_block = self._open.pop()
            self._depth[closed_tag] -= 1
            if is_block:
                self._end_block()
                tree = self._open_subtrees.pop()
                if tree.parts:
                    tree.end = len(self.blocks)
                    tree.digest = (
                        xxhash.xxh3_64_intdigest(
                            "\n".join([closed_tag, *tree.parts]).encode()
                        )
                        >> 1
                    )
                    self.subtrees.append(tree)
                    if self._open_subtrees:
                        self._open_subtrees[-1].parts.append(f"\t{tree.digest}")


def _classify_element(tag: str, attributes: str, in_content: bool) -> str:
    boilerplate_names = {tag} if tag in _BOILERPLATE_TAGS else set()
    declared_role = tag
    if attributes and tag not in ("html", "body", "main"):
        for name, value in _ATTRIBUTE.findall(attributes.lower()):
            if (
                name == "hidden"
                or name == "style"
                and "display:none" in value.replace(" ", "")
            ):
                return "chrome"
            # Ignore heading ids, since they only repeat the heading text.
            if name in ("class", "role") or name == "id" and tag not in _HEADINGS:
                for token in value.split():
                    words = set(_NAME.findall(token)) - _LAYOUT_NAMES
                    boilerplate_names.update(
                        words if words <= _BOILERPLATE_NAMES else ()
                    )
                declared_role = value.strip("\"' ") if name == "role" else declared_role
    # A header inside the article contains its title, so it isn't boilerplate.
    if boilerplate_names and not (in_content and boilerplate_names == {"header"}):
        return "chrome"
    return declared_role if declared_role in _MAIN_CONTENT_ROLES else ""
