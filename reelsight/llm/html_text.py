"""The visible text of web pages, laid out as a reader sees it.

A tree builder supplies the tags that HTML lets authors leave out and skips what is not
shown. Text is laid out as elements open and close: blocks stand apart, list items carry
their marks, and the cells of a table stand in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from operator import eq, ge, gt, le, lt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements whose content is never shown.
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "audio", "video", "canvas", "svg", "datalist"}

#: Elements with a blank line around them, and those that just begin a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "fieldset", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "aside", "header", "footer", "main", "address", "form",
                   "li", "dt", "dd", "figcaption", "details", "summary", "legend", "option", "caption", "center"}

#: An opening tag ends open elements of these kinds, up to an element that holds them.
ENDS = {
    "li": ({"li", "p"}, {"ul", "ol"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th", "caption"}, {"table"}), "th": ({"td", "th", "caption"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"})),
}

#: Cells are padded to their column's widest one up to this width; a longer cell just takes its space.
COLUMN = 40

#: What may stand in the head. Anything else ends it.
HEAD = {"title", "meta", "link", "base", "basefont", "bgsound", "style", "script", "noscript", "noframes", "template", "html", "head"}

#: The screen that pages are read on, in CSS pixels, and its other media features.
WIDTHS = {"width": 1280, "device-width": 1280, "height": 800, "device-height": 800}
FEATURES = {"orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine",
            "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference", "scripting": "enabled"}

#: Values that hide an element. One without display is gone with all it holds; visibility can be turned on again inside.
HIDDEN = {"display": {"none"}, "visibility": {"hidden", "collapse"}}

#: Spaces that nested lists are indented by at most.
INDENT = 40

_SHOWING = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)", re.I)
_SIMPLE = re.compile(r"[.#]?[\w-]+")
_CSS_SKIPPED = re.compile(r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|<!--|-->""", re.S)
_CSS_PART = re.compile(r"([^{};]*)([{};]|\Z)")
_AT_RULE = re.compile(r"@([\w-]+)(.*)", re.S)
_BRACKETS = re.compile(r"\(([^()]*)\)")
_COMPARED = {"<": lt, "<=": le, ">": gt, ">=": ge, "=": eq}


def _has_feature(feature: str) -> bool:
    """Whether the screen has a media feature, such as min-width: 40em, 30em <= width, or hover."""
    name, colon, value = (part.strip() for part in feature.partition(":"))
    if name in FEATURES:
        return FEATURES[name] == value if colon else FEATURES[name] != "no-preference"
    if colon:
        bound, dash, rest = name.partition("-")
        sign = {"min": ">=", "max": "<="}.get(bound)
        feature = f"{rest} {sign} {value}" if sign else f"{name} = {value}"
    terms = re.split(r"(<=|>=|<|>|=)", feature)
    sizes = []
    for term in map(str.strip, terms[::2]):
        length = re.fullmatch(r"(\d*\.?\d+)(px|r?em|)", term)
        sizes.append(WIDTHS.get(term) if not length else float(length[1]) * (16 if length[2].endswith("em") else 1))
    if len(sizes) == 1:
        return bool(sizes[0])
    return None not in sizes and all(_COMPARED[sign](a, b) for a, sign, b in zip(sizes, terms[1::2], sizes[1:]))


def _holds(condition: str) -> bool:
    """Whether a media condition without brackets holds; 1 and 0 stand for parts already decided."""
    condition = condition.strip()
    if condition.startswith("not "):
        return not _holds(condition[4:])
    for word, decide in ((" or ", any), (" and ", all)):
        if word in condition:
            return decide(map(_holds, condition.split(word)))
    return condition.removeprefix("only ").strip() in ("1", "all", "screen") or _has_feature(condition)


def on_screen(media: str) -> bool:
    """Whether a list of media queries applies to a normal screen."""
    media = " ".join(media.lower().split())
    while media != (media := _BRACKETS.sub(lambda m: f" {int(_holds(m[1]))} ", media)):
        pass
    return not media.strip() or any(_holds(" ".join(query.split())) for query in media.split(","))


def style_rules(css: str) -> Iterator[tuple[str, str]]:
    """(selectors, declaration) of the rules that apply to a normal screen, in their order."""
    blocks = [(True, "")]
    for text, mark in _CSS_PART.findall(_CSS_SKIPPED.sub(" ", css)):
        applies, selectors = blocks[-1]
        text = text.strip()
        if mark != "{":
            if applies and selectors and text:
                yield selectors, text
            if mark == "}" and len(blocks) > 1:
                blocks.pop()
        elif at := _AT_RULE.match(text):
            name, condition = at[1].lower(), at[2].strip()
            known = name == "layer" or name == "media" and on_screen(condition) or name == "supports" and not condition.startswith("not")
            blocks.append((applies and known, selectors))
        else:
            # The selectors of a rule inside another one say only part of what it applies to.
            blocks.append((applies and not selectors, text))


@dataclass
class _Flow:
    """Lines of text, as they come. gap: blank lines due before the next text, None on an open line."""

    lines: list[str] = field(default_factory=list)
    open: list[str] = field(default_factory=list)
    gap: int = 0
    space: bool = False
    mark: str = ""

    def write(self, text: str, indent: str) -> None:
        words = text.split()
        if not words:
            self.space = self.space or bool(text)
            return
        if not self.open:
            self.lines.extend([""] * (self.gap if self.lines else 0))
            self.open.append(indent + self.mark)
            self.mark = ""
        elif self.space or text[0].isspace():
            self.open.append(" ")
        self.open.append(" ".join(words))
        self.space = text[-1].isspace()

    def end_line(self, gap: int = 0) -> None:
        if self.open:
            self.lines.append("".join(self.open).rstrip())
            self.open, self.gap = [], 0
        self.gap, self.space = max(self.gap, gap), False

    def whole_lines(self, lines: list[str], indent: str) -> None:
        """Lines that keep their spaces."""
        self.end_line()
        if lines:
            self.lines.extend([""] * (self.gap if self.lines else 0))
            self.lines.extend(indent + self.mark + line.rstrip() for line in lines)
            self.gap, self.mark = 0, ""


@dataclass
class _Element:
    tag: str
    seen: bool
    indent: str
    flow: _Flow
    count: int = 0
    rows: list[list[list[str]]] | None = None
    shown: bool = True
    visible: bool = True
    kept: list[str] | None = None


class PageText(HTMLParser):
    """Feed it a page, close it, and read text()."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.flow = _Flow()
        self.stack = [_Element("", True, "", self.flow)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.hidden: dict[str, dict[str, bool]] = {"display": {}, "visibility": {}}
        self.css: list[str] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def text(self) -> str:
        while len(self.stack) > 1:
            self._close()
        self.flow.end_line()
        return "\n".join(self.flow.lines)

    def _is_hidden(self, how: str, tag: str, attributes: dict[str, str | None]) -> bool | None:
        """Whether styles hide an element by display or visibility; None if they say nothing about it."""
        own = [value for name, value in _SHOWING.findall(attributes.get("style") or "") if name.lower() == how]
        if own:
            return own[-1].lower() in HIDDEN[how]
        names = [tag, f"#{attributes.get('id')}", *(f".{c}" for c in (attributes.get("class") or "").split())]
        said = [self.hidden[how][n] for n in names if n in self.hidden[how]]
        return any(said) if said else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack[-1].tag == "head" and tag not in HEAD:
            self._close()
        if tag in BLOCKS and tag not in ("html", "body", "option"):
            self._end({"p"}, {"table", "td", "th", "li", "button"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in ("td", "th") and self.stack[-1].rows is not None:
            self.handle_starttag("tr", [])
        above, attributes = self.stack[-1], dict(attrs)
        if tag == "style":
            self.css = [f"@media {attributes.get('media') or 'all'} {{"]
        gone = self._is_hidden("display", tag, attributes)
        if gone is None:
            gone = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
        unseen = self._is_hidden("visibility", tag, attributes)
        shown = above.shown and tag not in UNSEEN and not gone
        visible = above.visible if unseen is None else not unseen
        seen = shown and visible
        own = _Element(tag, seen, above.indent, above.flow, shown=shown, visible=visible, kept=above.kept)
        if seen:
            if own.kept is not None and (tag == "br" or tag in BLOCKS):
                self._break_kept(own, tag)
            if tag == "pre":
                own.kept = []
            if tag == "br":
                if own.kept is None:
                    own.flow.end_line()
            elif tag in BLOCKS:
                own.flow.end_line(int(tag in SPACED and not (tag in ("ul", "ol") and above.tag == "li")))
            if tag == "li":
                above.count += 1
                own.flow.mark = f"{above.count}. " if above.tag == "ol" else "- "
            elif tag in ("ul", "ol", "dd", "blockquote") and any(e.tag in ("li", "dl") for e in self.stack[-2:]):
                own.indent = (own.indent + "  ")[:INDENT]
            elif tag == "table":
                own.rows = []
            elif tag == "tr" and (table := self._table()):
                table.rows.append([])
            elif tag in ("td", "th"):
                own.flow, own.indent, own.kept = _Flow(), "", None
                wide = attributes.get("colspan") or ""
                own.count = min(int(wide), 1000) if wide.isdecimal() else 1
        if tag not in VOID:
            self.places[tag].append(len(self.stack))
            self.stack.append(own)

    def _break_kept(self, own: _Element, tag: str) -> None:
        """A new line in text that keeps its spaces. Tables are laid out by themselves, after the text so far."""
        if tag == "table":
            self._write_kept(own)
        elif tag == "br" or (own.kept and not own.kept[-1].endswith("\n")):
            own.kept.append("\n")

    def _write_kept(self, own: _Element) -> None:
        text = "".join(own.kept)
        own.flow.whole_lines(text.strip("\n").split("\n") if text.strip() else [], own.indent)
        own.kept.clear()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        else:
            self._end({tag}, {"table"} if tag in ("td", "th") else set() if tag == "table" else {"td", "th"}, innermost=True)

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip():
            self._close()
        own = self.stack[-1]
        if own.tag == "style":
            self.css.append(data)
        elif own.seen and own.kept is not None:
            own.kept.append(data)
        elif own.seen:
            own.flow.write(data, own.indent)

    def _table(self) -> _Element | None:
        return next((e for i in reversed(self.places["table"]) if (e := self.stack[i]).rows is not None), None)

    def _end(self, tags: set[str], within: set[str], innermost: bool = False) -> None:
        """Close the outermost, or innermost, open element of these tags that lies inside the nearest one of within."""
        holder = max((self.places[t][-1] for t in within - tags if self.places[t]), default=0)
        inside = [self.places[t] for t in tags if self.places[t] and self.places[t][-1] > holder]
        if inside:
            found = max(p[-1] for p in inside) if innermost or not within else min(p[bisect_right(p, holder)] for p in inside)
            while len(self.stack) > found:
                self._close()

    def _read_style(self) -> None:
        """Note which names the style sheet hides. A later rule for the same name replaces an earlier one."""
        for selectors, declaration in style_rules("".join(self.css)):
            if found := _SHOWING.match(declaration):
                names = {n for n in map(str.strip, selectors.split(",")) if _SIMPLE.fullmatch(n)}
                how = found[1].lower()
                self.hidden[how].update(dict.fromkeys(names, found[2].lower() in HIDDEN[how]))

    def _close(self) -> None:
        own = self.stack.pop()
        self.places[own.tag].pop()
        if own.tag == "style" and not self.places["noscript"] and not self.places["template"]:
            self._read_style()
        if not own.seen:
            return
        if own.tag == "pre":
            self._write_kept(own)
        elif own.kept is not None and own.tag in BLOCKS:
            self._break_kept(own, "")
        if own.tag in ("td", "th"):
            own.flow.end_line()
            table = self._table()
            if table:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].extend([own.flow.lines, *([[]] * (own.count - 1))])
            else:
                self.stack[-1].flow.whole_lines(own.flow.lines, own.indent)
        elif own.rows is not None:
            own.flow.whole_lines(_columns(own.rows), own.indent)
            own.flow.end_line(1)
        elif own.tag in BLOCKS:
            own.flow.end_line(int(own.tag in SPACED and not (own.tag in ("ul", "ol") and self.stack[-1].tag == "li")))
            if own.tag == "li":
                own.flow.mark = ""


def _columns(rows: list[list[list[str]]]) -> list[str]:
    """Table rows as lines, each column as wide as its widest cell of up to COLUMN characters."""
    widths: list[int] = []
    for row in rows:
        widths.extend([0] * (len(row) - len(widths)))
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *(len(line) for line in cell if len(line) <= COLUMN)])
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)).rstrip())
    return lines


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for a null or empty one."""
    page = PageText()
    page.feed(html or "")
    page.close()
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """pages (html string) with text string in place of html.

    Every row is kept; a null page, or one that shows nothing, has an empty text. A page is read as a whole, in
    time that grows with its length, however deeply its elements are nested. An existing column text is replaced.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    schema = pages.select(*kept, F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([page_text(h.as_py()) for h in part.column("html")], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), texts], names=[*kept, "text"])

    return pages.select(*kept, "html").mapInArrow(run, schema)
