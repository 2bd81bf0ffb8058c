"""Extract text lines from an HTML page, excluding boilerplate identified by its markup."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# HTML tags grouped by their effect on text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg".split()
)
_IGNORED_TAGS |= {"template", "textarea", "title", "video"}
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = set(
    "address article body center details div dl fieldset figure hr html main".split()
)
_BLOCK_TAGS |= (
    {"ol", "section", "summary", "table", "tr", "ul"} | _PROSE_TAGS | _BOILERPLATE_TAGS
)

# The open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)

# Words in a class, id or role that indicate site boilerplate rather than article content.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|dialog|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo|related|search|share|sidebar|social|sponsored|subscribe|widget)"
    r"(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?]")

# Marked sections and overlong numeric character references can make the standard parser raise.
_UNPARSABLE = re.compile(r"<!\[[^>]*>?|&#\d{32,};?")


@dataclass(slots=True)
class Line:
    """The text of a block element. `place` is a hash of its DOM path of tags and classes."""

    text: str
    place: int
    tag: str
    is_link: bool
    is_article_prose: bool


@dataclass(slots=True)
class _Element:
    """An HTML element spanning lines `first:end`, with flags that also apply to its children."""

    tag: str
    place: int = 0
    first: int = 0
    end: int = 0
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    is_furniture: bool = False

    def holds(self, line_idx: int | None) -> bool:
        return line_idx is not None and self.first <= line_idx < self.end


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.lines: list[Line] = []
        self.closed_blocks: list[_Element] = []
        self._open = [_Element("")]
        self._open_blocks = self._open.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._only_links = True

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._open_blocks[-1]
            is_prose = block.in_article and block.tag in _PROSE_TAGS
            self.lines.append(
                Line(text, block.place, block.tag, self._only_links, is_prose)
            )
        self._pieces, self._only_links = [], True

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_line()
                element.end = len(self.lines)
                self.closed_blocks.append(self._open_blocks.pop())
            if element.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._open[-1].unseen
        if is_block:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
            self._end_line()
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag == "br" else "")
            return
        parent = self._open[-1]
        attributes = {name: (value or "").lower() for name, value in attrs}
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        is_boilerplate = bool(
            tag in _BOILERPLATE_TAGS or is_hidden or _BOILERPLATE_NAME.search(names)
        )
        element = _Element(
            tag,
            zlib.crc32(f"{tag}.{attributes.get('class', '')}".encode(), parent.place),
            len(self.lines),
            unseen=parent.unseen
            or tag in _IGNORED_TAGS
            or (is_boilerplate and not is_block),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_article=parent.in_article or tag == "article",
            is_furniture=is_boilerplate and tag not in ("html", "body", "main"),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] > 0:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title = self.title or data
        elif not element.unseen:
            self._pieces.append(data)
            self._only_links &= element.in_link or not any(map(str.isalnum, data))

    def read(self, html: str) -> None:
        self.feed(_UNPARSABLE.sub("", html))
        if not _UNFINISHED_TAG.match(self.rawdata):
            self.close()
        self._close("")


def _outside_blocks_mask(blocks: list[_Element], n_lines: int) -> list[bool]:
    """Return a mask that is true for each line outside all `blocks`."""
    depth_deltas = [0] * (n_lines + 1)
    for block in blocks:
        depth_deltas[block.first] += 1
        depth_deltas[block.end] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:n_lines])]


def extract_candidate_lines(html: str) -> tuple[str, list[Line]]:
    """Return a page's title and its candidate article lines.

    Lines come from the first of these that exists: an `article` with the headline or with much of
    the text, `main`, the smallest block with the headline and most of the text, or the whole page.
    A block that wraps the article is kept even if its name suggests boilerplate.
    """
    parser = _LineParser()
    parser.read(html)
    lines, blocks = parser.lines, parser.closed_blocks
    h1_indices = [i for i, line in enumerate(lines) if line.tag == "h1"]
    headline_idx = next((i for i in h1_indices if lines[i].is_article_prose), None)
    main = next(
        (block for block in blocks if block.tag == "main" and block.first < block.end),
        None,
    )
    text_offsets = [
        0,
        *accumulate(0 if line.is_link else len(line.text) for line in lines),
    ]

    def text_fraction(block: _Element) -> float:
        return (text_offsets[block.end] - text_offsets[block.first]) / max(
            text_offsets[-1], 1
        )

    def wraps_article(block: _Element) -> bool:
        if inner := article or main:
            return block.first <= inner.first and inner.end <= block.end
        return (
            bool(h1_indices)
            and block.holds(h1_indices[-1])
            and text_fraction(block) > 0.8
        )

    articles = [block for block in blocks if block.tag == "article"]
    article = next((block for block in articles if block.holds(headline_idx)), None)
    keep_mask = _outside_blocks_mask(
        [b for b in blocks if b.is_furniture and not wraps_article(b)], len(lines)
    )
    if headline_idx is None:
        headline_idx = next((i for i in h1_indices if keep_mask[i]), None)
    else:
        keep_mask[headline_idx] = True

    line_lengths = (
        len(line.text) * (keep and not line.is_link)
        for line, keep in zip(lines, keep_mask)
    )
    text_offsets = [0, *accumulate(line_lengths)]
    headline_ancestors = (
        b for b in blocks if b.holds(headline_idx) and b.end - b.first > 1
    )
    content_block = (
        article
        or max(
            (block for block in articles if text_fraction(block) > 0.25),
            key=text_fraction,
            default=None,
        )
        or main
        or next(
            (block for block in headline_ancestors if text_fraction(block) > 0.5),
            blocks[-1],
        )
    )
    start = (
        headline_idx if headline_idx == content_block.first - 1 else content_block.first
    )
    return parser.title, [
        line
        for i, line in enumerate(lines[start : content_block.end], start)
        if keep_mask[i]
        and (line.is_article_prose or i == headline_idx or not line.is_link)
    ]
