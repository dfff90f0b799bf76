"""Visible text of web pages, laid out as a browser would show it.

A tolerant tree builder closes and opens the tags that authors leave out. Each open element
knows whether it is shown and which flow of lines its text belongs to. Blocks start new lines,
list items get a marker and an indent, and the cells of a table are padded to their columns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never shown, and void elements, which have no content.
NOT_SHOWN = frozenset("script style template noscript title iframe object datalist".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEAD_ONLY = frozenset("base link meta noscript script style template title".split())
#: Blocks with a blank line around them, and blocks that only start a new line.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
PLAIN = frozenset("address article aside body caption dd details div dt fieldset figcaption footer form header hr html legend li main nav section summary".split())
#: Start tag: the open elements that it ends, and the elements beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    **dict.fromkeys(("tr", "tbody", "thead", "tfoot"), ({"tr", "caption"}, {"table"})),
}
#: Longer cells don't widen their column, so one long cell can't fill all other rows with spaces.
WIDEST = 40
MAX_SPAN = 1000

_GAPS = re.compile(r"[ \t\n\r\f]+")


class Flow:
    """Lines of one column of text, with white space collapsed and at most one blank line in a row."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.open: list[str] = []
        self.blank = False

    def text(self, data: str, pre: bool) -> None:
        if pre:
            first, *rest = data.split("\n")
            self.open.append(first)
            for line in rest:
                self.line_break()
                self.open.append(line)
        elif data := _GAPS.sub(" ", data):
            ends = not self.open or self.open[-1][-1:] in ("", " ")
            self.open.append(data[1:] if ends and data[0] == " " else data)

    def line_break(self) -> None:
        self._add(["".join(self.open).rstrip(" ")])
        self.open = []

    def end_line(self, blank: bool = False) -> None:
        if "".join(self.open).strip(" "):
            self.line_break()
        self.open = []
        self.blank |= blank

    def block(self, lines: list[str]) -> None:
        self.end_line()
        if lines:
            self._add(lines)

    def _add(self, lines: list[str]) -> None:
        if self.blank and self.lines and self.lines[-1]:
            self.lines.append("")
        self.blank = False
        self.lines.extend(lines)

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


@dataclass
class Element:
    tag: str
    flow: Flow
    displayed: bool = True
    visible: bool = True
    pre: bool = False
    number: int | None = None  # of the next item of an ordered list
    span: tuple[int, int] = (1, 1)
    rows: list[list[list[str]]] = field(default_factory=list)
    below: dict[int, int] = field(default_factory=dict)  # rows that a cell above still covers, by column


def table_lines(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells as lines, each column as wide as its widest cell of at most WIDEST characters."""
    widths: Counter[int] = Counter()
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *(len(x) for x in cell if len(x) <= WIDEST), 0, 0)
    lines = []
    for row in rows:
        for parts in zip_longest(*row, fillvalue=""):
            lines.append("  ".join(x.ljust(widths[i]) for i, x in enumerate(parts)).rstrip())
    return lines


class Renderer(HTMLParser):
    """Builds the tree of open elements and writes the text of each into its flow."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", Flow())]
        self.counts: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.counts["head"] and tag not in HEAD_ONLY:
            self._close("head")
        if tag in SPACED or tag in PLAIN:
            self._end_open({"p"}, {"table", "td", "th", "li"})
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag in ("td", "th") and self.counts["table"] and self.stack[-1].tag != "tr":
            self._open("tr", {})
        given = {k: v or "" for k, v in reversed(attrs)}
        if tag in VOID:
            top = self.stack[-1]
            if tag in ("br", "hr") and top.displayed:
                top.flow.line_break() if tag == "br" else top.flow.end_line()
            return
        self._open(tag, given)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag(tag, [])
        elif self.counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip():
            self._close("head")
        top = self.stack[-1]
        if top.displayed and top.visible:
            top.flow.text(data, top.pre)

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        if not any(self.counts[t] for t in tags):
            return
        found = None
        for element in reversed(self.stack):
            if element.tag in within:
                break
            if element.tag in tags:
                found = element.tag
        if found:
            self._close(found, last=tags)

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        up = self.stack[-1]
        style = re.sub(r"\s", "", attrs.get("style", "").lower())
        new = Element(tag, up.flow, up.displayed and tag not in NOT_SHOWN | {"head"} and "hidden" not in attrs and "display:none" not in style,
                      up.visible, up.pre or tag in ("pre", "textarea"))
        if "visibility:" in style:
            new.visible = "visibility:visible" in style
        if tag == "ol":
            new.number = int(attrs["start"]) if re.fullmatch(r"-?\d{1,9}", attrs.get("start", "")) else 1
        if new.displayed and (tag in SPACED or tag in PLAIN):
            up.flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.counts["li"]))
        if tag in ("li", "td", "th", "blockquote"):
            new.flow = Flow()
            new.span = tuple(min(MAX_SPAN, int(x)) if re.fullmatch(r"[1-9]\d{0,8}", x := attrs.get(k, "")) else 1 for k in ("colspan", "rowspan"))
        if tag == "tr" and self.counts["table"]:
            next(e for e in reversed(self.stack) if e.tag == "table").rows.append([])
        self.stack.append(new)
        self.counts[tag] += 1

    def _close(self, tag: str, last: set[str] | None = None) -> None:
        """Close elements up to the nearest ``tag``, or as long as one of ``last`` is open above it."""
        while len(self.stack) > 1:
            done = self.stack.pop()
            self.counts[done.tag] -= 1
            self._write(done)
            if done.tag == tag and (last is None or self.stack[-1].tag not in last):
                return

    def _write(self, done: Element) -> None:
        up = self.stack[-1]
        if not done.displayed:
            return
        if done.tag == "li":
            owner = next((e for e in reversed(self.stack) if e.tag in ("ul", "ol")), up)
            mark = "- " if owner.number is None else f"{owner.number}. "
            owner.number = None if owner.number is None else owner.number + 1
            if lines := done.flow.finish():
                up.flow.block([(" " * len(mark) if i else mark) + x if x else x for i, x in enumerate(lines)])
        elif done.tag == "blockquote":
            up.flow.block([f"  {x}" if x else x for x in done.flow.finish()])
        elif done.tag in ("td", "th"):
            table = next((e for e in reversed(self.stack) if e.tag == "table"), None)
            if table is None or not table.rows:
                up.flow.block(done.flow.finish())
                return
            row = table.rows[-1]
            self._skip_covered(table, row)
            for i in range(done.span[0]):
                if done.span[1] > 1:
                    table.below[len(row)] = done.span[1]
                row.append([] if i else done.flow.finish())
        elif done.tag == "table":
            up.flow.block(table_lines([r for r in done.rows if any(r)]))
        if done.tag == "tr" and (table := next((e for e in reversed(self.stack) if e.tag == "table"), None)) and table.rows:
            self._skip_covered(table, table.rows[-1])
            table.below = {k: n - 1 for k, n in table.below.items() if n > 1}
        if done.tag in SPACED or done.tag in PLAIN:
            up.flow.end_line(done.tag in SPACED and not (done.tag in ("ul", "ol") and self.counts["li"]))

    @staticmethod
    def _skip_covered(table: Element, row: list[list[str]]) -> None:
        while len(row) in table.below:
            row.append([])

    def text(self) -> str:
        self.close()
        self._close("")
        return "\n".join(self.stack[0].flow.finish())


def render(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty page."""
    if not html:
        return ""
    page = Renderer()
    page.feed(html)
    return page.text()


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, text) for every row of ``pages``: the visible text of its whole HTML.

    Null and empty pages, and pages that show nothing, give an empty text. Repeated rows and null
    keys are kept. Other columns of ``pages`` are neither read nor returned.
    """
    @F.pandas_udf("string")
    def visible(values: pd.Series) -> pd.Series:
        return values.map(render)

    return pages.select(F.col(key), visible(F.col(html)).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
