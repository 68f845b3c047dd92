"""Visible text of HTML pages, laid out as a browser would: blocks, lists and tables."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.readers import read_table

_OPENING = re.compile(r"<(?:(!--)|([!?])|/?[a-zA-Z])")
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
#: The same for a page whose quotes don't pair up.
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

_ZEROS = re.compile(r"&#0+(?=[0-9])")
_NO_CHARACTER = re.compile(r"&#[0-9]{8,};?")

#: Columns of a table are lined up to this width; longer cells push the next one on.
COLUMN_WIDTH = 100

VOID = {*"area base br col embed hr img input link meta source track wbr".split()}
RAW = {*"script style textarea title xmp iframe noembed noframes".split()}
UNSEEN = {*"head script style template noscript title iframe noembed noframes datalist object audio video canvas".split()}
#: What a head can hold. Anything else, text too, ends it.
IN_HEAD = {*"base basefont bgsound link meta noframes noscript script style template title".split()}
#: Parts of a drawing that only show where others use them.
UNDRAWN = {*"defs symbol clippath mask marker pattern".split()}
BLOCK = {*("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
           "header hgroup hr html legend li main menu nav ol p pre search section summary table ul tr caption thead tbody tfoot").split()}
SPACED = {*"p h1 h2 h3 h4 h5 h6 blockquote ul ol dl table pre figure hr".split()}
#: A start tag closes these open elements, up to the nearest of the elements that bound them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, {"html"}),
    **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    **{t: ({"p"}, {"td", "th", "li", "div", "table", "button"}) for t in BLOCK - {"li", "dt", "dd", "tr", "thead", "tbody", "tfoot", "caption", "body", "html"}},
}


@dataclass
class Node:
    tag: str
    hidden: bool = False
    start: int = 1
    children: list[Node | str] = field(default_factory=list)
    attributes: dict[str, str] = field(default_factory=dict)


def unescape(text: str) -> str:
    """The text with its character references resolved."""
    try:
        return html.unescape(text)
    except ValueError:  # a number too long to read stands for no character
        return html.unescape(_NO_CHARACTER.sub("\ufffd", _ZEROS.sub("&#", text)))


class _Scanner:
    """Finds the tags, comments and declarations of a page, one after the other.

    A tag whose quotes don't pair up ends at the next ``>``, and so do all that follow. What
    begins like a tag but never ends is text. So nothing is read over and over, however
    broken the page is.
    """

    def __init__(self, page: str) -> None:
        self.page, self.pattern = page, _TAG

    def next(self, at: int) -> tuple[int, int, re.Match | None] | None:
        """Where the next one begins and ends, with the parts of a tag; None after the last."""
        opening = _OPENING.search(self.page, at)
        if opening is None:
            return None
        if opening[1] or opening[2]:
            close = "-->" if opening[1] else ">"
            found = self.page.find(close, opening.end())
            return opening.start(), len(self.page) if found < 0 else found + len(close), None
        tag = self.pattern.match(self.page, opening.start())
        if tag is None:
            self.pattern = _LOOSE_TAG
            tag = self.pattern.match(self.page, opening.start())
        return tag and (tag.start(), tag.end(), tag)


def parse(page: str) -> Node:
    """The element tree. End tags may be missing; those without a start tag are ignored."""
    root = Node("html")
    stack, at, size = [root], 0, len(page)
    scanner = _Scanner(page)

    def add_text(text: str) -> None:
        if stack[-1].tag == "head" and text.strip():
            stack.pop()
        stack[-1].children.append(text)

    while at < size and (found := scanner.next(at)):
        start, end, token = found
        if start > at:
            add_text(page[at:start])
        at = end
        tag = token[2].lower() if token else ""
        if not tag or tag == "html":
            continue
        if stack[-1].tag == "head" and not token[1] and tag not in IN_HEAD:
            stack.pop()
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth and not (tag not in BLOCK and any(n.tag in ("td", "th", "table") for n in stack[depth + 1:])):
                del stack[depth:]
            continue
        closed, bounds = CLOSES.get(tag, ((), ()))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in bounds:
                break
            if stack[i].tag in closed:
                del stack[i:]
                if tag not in ("tr", "thead", "tbody", "tfoot"):
                    break
        node = Node(tag, tag in UNSEEN)
        if token[3].strip():
            attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(token[3])}
            node.attributes = attributes
            node.hidden |= "hidden" in attributes or bool(_HIDING_STYLE.search(attributes.get("style", "")))
            if tag == "ol" and re.fullmatch(r"-?\d{1,9}", attributes.get("start", "")):
                node.start = int(attributes["start"])
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            node.children.append(page[at:end.start() if end else size])
            at = end.end() if end else size
        elif tag not in VOID and not (token[3].endswith("/") and (tag == "svg" or any(n.tag == "svg" for n in stack))):
            if len(stack) < 400:  # deeper elements are taken as siblings, as browsers do
                stack.append(node)
    if at < size:
        add_text(page[at:])
    return root


class _Lines:
    """Text being laid out: runs of white space are one space, blocks start a new line."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", unescape(text))
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        self.line = []
        if line or always:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.extend(lines)


def _inside(node: Node, tags: set[str], but: set[str]) -> list[Node]:
    """The outermost elements of the given kinds, without those in hidden ones or in ``but``."""
    found = []
    for child in node.children:
        if not isinstance(child, str) and not child.hidden and child.tag not in but:
            found += [child] if child.tag in tags else _inside(child, tags, but)
    return found


def _shown(node: Node) -> list[Node | str]:
    """What shows of an element: of a menu the chosen option, of a drawing its labels."""
    if node.tag == "svg":
        return [part for label in _inside(node, {"text", "foreignobject"}, UNDRAWN) for part in (label, " ")]
    if node.tag != "select":
        return node.children
    options = _inside(node, {"option"}, set())
    if "multiple" not in node.attributes and node.attributes.get("size", "1") in ("", "0", "1"):
        chosen = [o for o in options if "selected" in o.attributes][-1:]
        options = chosen or [o for o in options if "disabled" not in o.attributes][:1]
    texts = [o.attributes.get("label") or _SPACE.sub(" ", _all_text(o)).strip() for o in options]
    return [part for text in texts for part in (Node("br"), text)][1:]


def _lay_out(node: Node, out: _Lines) -> None:
    number = node.start
    for child in _shown(node):
        if isinstance(child, str):
            out.text(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            out.end_line(always=True)
        elif child.tag in BLOCK or child.tag in ("td", "th"):
            out.end_line()
            out.gap |= child.tag in SPACED and not (node.tag == "li" and child.tag in ("ul", "ol"))
            if child.tag == "table":
                out.put(_table(child))
            elif child.tag == "pre":
                out.put(unescape(_all_text(child)).strip("\n").split("\n"))
            elif child.tag == "li":
                mark = f"{number}. " if node.tag == "ol" else "- "
                number += 1
                inner = _block(child)
                if inner:
                    out.put([mark + inner[0], *(" " * len(mark) + line if line else "" for line in inner[1:])])
            else:
                _lay_out(child, out)
                out.end_line()
            out.gap |= child.tag in SPACED and node.tag != "li"
        else:
            _lay_out(child, out)


def _all_text(node: Node) -> str:
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else "" if c.hidden else _all_text(c) for c in _shown(node))


def _block(node: Node) -> list[str]:
    out = _Lines()
    _lay_out(node, out)
    out.end_line()
    return out.lines


def _table(table: Node) -> list[str]:
    """Rows as lines, with the cells of a column starting at the same place."""
    before, rows = [], []

    def collect(node: Node) -> None:
        for child in node.children:
            if isinstance(child, str) or child.hidden:
                if isinstance(child, str) and child.strip():
                    before.append(_SPACE.sub(" ", unescape(child)).strip())
            elif child.tag == "tr":
                rows.append([(_block(c), _span(c)) if isinstance(c, Node) else ([_SPACE.sub(" ", unescape(c)).strip()], 1) for c in child.children
                             if not (isinstance(c, str) and not c.strip()) and not (isinstance(c, Node) and c.hidden)])
            elif child.tag in ("thead", "tbody", "tfoot", "form"):
                collect(child)
            elif child.tag in ("td", "th"):
                rows.append([(_block(child), 1)])
            else:
                before.extend(_block(child))

    collect(table)
    most = max(map(len, rows), default=0)  # no cell can span more columns than there are
    widths, lines = [0] * (2 * most), []
    for row in rows:
        column = 0
        for cell, span in row[:-1]:
            if span == 1 and column < len(widths):
                widths[column] = max(widths[column], min(COLUMN_WIDTH, max(map(len, cell), default=0)))
            column += min(span, most)
    for row in rows:
        column, room = 0, []
        for _, span in row:
            span = min(span, most)
            room.append(sum(widths[column:column + span]) + 2 * (span - 1))
            column += span
        for i in range(max((len(cell) for cell, _ in row), default=0)):
            cells = [(cell[i] if i < len(cell) else "").ljust(width) for (cell, _), width in zip(row, room)]
            lines.append("  ".join(cells).rstrip())
    return before + lines


def _span(cell: Node) -> int:
    """The number of columns that a cell covers."""
    span = cell.attributes.get("colspan", "")
    return max(1, int(span)) if re.fullmatch(r"[0-9]{1,4}", span) else 1


def visible_text(page: str | None) -> str:
    """All text that a reader of the page sees; empty for a null."""
    return "\n".join(_block(parse(page))) if page else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` for each row of ``pages`` (``html``).

    A null or empty page gives an empty text. Rows are kept one for one, repeated ids
    included; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(page.as_py()) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "html").mapInArrow(run, "page_id long, text string")


def run_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
