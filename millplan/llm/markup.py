"""Parse an HTML page into nested boxes and text blocks, in a single pass that tolerates malformed markup."""

import re
from html import unescape
from typing import NamedTuple

import xxhash

from millplan.llm.element_names import (
    ADVERT_WORDS,
    CONTENT_WORDS,
    ElementNames,
    parse_element_names,
    word_set,
)
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by their role in a page.
HEADING_TAGS = word_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | word_set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th "
    "details summary hgroup header"
)
CONTAINER_TAGS = word_set("main article section div td center form fieldset")
BOILERPLATE_TAGS = word_set("nav aside footer menu dialog")
IGNORED_TAGS = word_set("button select label svg canvas object audio video template")
VOID_TAGS = word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_DOCUMENT_TAGS = word_set("html head body")
_IMPLICITLY_CLOSED_TAGS = {"li": word_set("p li"), "tr": word_set("p td th tr")}
_IMPLICITLY_CLOSED_TAGS |= dict.fromkeys(
    ("dt", "dd"), word_set("p dt dd")
) | dict.fromkeys(("td", "th"), word_set("p td th"))

_TAG = re.compile(
    r"""<(?: !--(?:-?>|.*?--!?>|.*)
          | (script|style|title|textarea|noscript|iframe)(?![^\s/>])(?:/>|[^<>]*+(?<=["'\s]/)>|.*?</\1\s*>|.*)
          | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
          | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_WORD_CHARACTER = re.compile(r"\w")
# Used to truncate numeric character references, because int() rejects strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Box:
    """A block-level element that spans the page's blocks from ``start`` to ``end`` (exclusive).

    ``path`` hashes the tags and labels (with digits removed) from the root to this element, so it is the same on
    all pages that share a template. Section ids are excluded. The other attributes are set by layout analysis.
    """

    size = weight = own_weight = doubts = 0
    trust = 1.0
    is_noise = in_furniture = holds_main = holds_headline = is_record = False

    def __init__(self, parent: "Box | None", tag: str, names: ElementNames, start: int):
        self.parent = parent
        self.tag = tag
        self.names = names
        self.start = start
        self.end = start
        self.children: list[Box] = []
        is_labelled = names.label and (names.has_class or tag != "section")
        path_segment = (
            f"{tag}.{re.sub('[0-9]+', '', names.label)}" if is_labelled else tag
        )
        self.path = (
            xxhash.xxh64_intdigest(path_segment.encode(), parent.path if parent else 0)
            >> 1
        )
        self.is_prose = tag in PROSE_TAGS
        self.is_article = (
            tag == "article" or "article" in names.words and "body" in names.words
        )
        is_content = tag in ("article", "main") or not names.words.isdisjoint(
            CONTENT_WORDS
        )
        self.in_article = is_content or parent is not None and parent.in_article


class Block(NamedTuple):
    """A run of text. ``size`` counts the characters outside links, and is 0 if they are only link separators."""

    box: Box
    text: str
    size: int


class Page:
    """A parsed page, with its ``boxes`` in pre-order (parents first) and its ``blocks`` in document order."""

    def __init__(self, html: str):
        self.boxes = [Box(None, "body", ElementNames(), 0)]
        self.blocks: list[Block] = []
        # Stack of open elements, as (tag, own or enclosing box, is_ignored, in_link).
        self._open = [("", self.boxes[0], False, False)]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._linked = 0
        self._has_words = False
        self._after_break = False

        tokens = _TAG.split(html)
        self._add_text(tokens[0])
        for closing_slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if closing_slash:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        for box in reversed(self.boxes[1:]):
            box.parent.end = max(box.parent.end, box.end)

    def _add_text(self, text: str) -> None:
        _, _, is_ignored, in_link = self._open[-1]
        if text and not is_ignored:
            self._after_break = self._after_break and text.isspace()
            self._parts.append(
                text := (
                    unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            )
            if in_link:
                self._linked += len(text.strip())
            elif not self._has_words:
                self._has_words = bool(_WORD_CHARACTER.search(text))

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                box = self._open[-1][1]
                is_all_links = self._linked and not self._has_words
                self.blocks.append(
                    Block(
                        box,
                        text,
                        0 if is_all_links else max(len(text) - self._linked, 1),
                    )
                )
                box.end = len(self.blocks)
            self._parts, self._linked, self._has_words, self._after_break = (
                [],
                0,
                False,
                False,
            )

    def _start(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            if tag == "hr" or tag == "br" and self._after_break:
                self._end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
            return

        names = parse_element_names(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (open_tag := self._open[-1][1].tag) in _IMPLICITLY_CLOSED_TAGS.get(
                tag, ("p",)
            ) or open_tag in HEADING_TAGS:
                self._close(open_tag)
        _, box, is_ignored, in_link = self._open[-1]
        in_sentence = (
            box.is_prose or self._has_words or self._depths.get("code")
        ) and "-" not in tag
        if (
            tag in _BLOCK_TAGS
            or (names.tells_noise or names.hints_noise)
            and not in_sentence
        ):
            self._end_block()
            box.children.append(Box(box, tag, names, len(self.blocks)))
            self.boxes.append(box := box.children[-1])
        elif names.is_hidden or names.tells_noise and names.words & ADVERT_WORDS:
            is_ignored = True
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            (
                tag,
                box,
                is_ignored or tag in IGNORED_TAGS,
                in_link or tag == "a" and "href" in attributes.lower(),
            )
        )

    def _close(self, tag: str) -> None:
        if not self._depths.get(tag):
            return
        depth = self._depths[tag][-1]
        if self._open[depth - 1][1] is not self._open[-1][1]:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()
