"""Extract raw text from a page's infobox. The Spark expressions that interpret it are in `pages`.

This is the library's only Python UDF, needed because Spark's XML functions reject ordinary HTML. The module depends
on nothing else in the package and is pickled by value, so the package need not be installed on executors.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_TEXTS_SCHEMA = (
    "country_pieces array<string>, geo_text string, population_cell string, population_row string, "
    "box_rows array<struct<header: string, label: string, cell: string>>"
)

# Limit the Arrow batch size and the number of pages a worker holds as Python objects at once.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20
PAGES_PER_SLICE = 256

# Matches a text node and the markup after it. Unterminated markup extends to the end of the page.
TOKEN = re.compile(
    r"""((?:[^<]+|<(?![a-z/!?]))*+)
    (?: <!--.*?(?:-->|\Z)
      | <(script|style)(?=[\s/>]).*?(?:</\2\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[^>]*>?
      | \Z
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# The HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The tag and CSS class of each part of an infobox row.
ROW_PARTS = {
    "header": ("th", "infobox-header"),
    "label": ("th", "infobox-label"),
    "cell": ("td", "infobox-data"),
}


class Element:
    """An HTML element spanning the page's text nodes from `start` (inclusive) to `end` (exclusive)."""

    __slots__ = ("tag", "attributes", "parent", "row", "in_box", "start", "end")

    def __init__(self, tag: str, attributes: str, parent: Element | None, start: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = start
        self.end = sys.maxsize
        self.row = parent and (parent if parent.tag == "tr" else parent.row)
        self.in_box = bool(parent and parent.in_box) or self.is_a("table", "infobox")

    def is_a(self, tag: str, css_class: str) -> bool:
        if self.tag != tag or css_class not in self.attributes:
            return False
        class_values = (
            value
            for name, value in ATTRIBUTE.findall(self.attributes)
            if name.lower() == "class"
        )
        return css_class in next(class_values, "").strip("\"'").split()


class Page:
    """A page's elements and text nodes in document order. An end tag also closes any unclosed descendants."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.elements: list[Element] = []
        current: Element | None = None
        open_tag_counts: defaultdict[str, int] = defaultdict(int)
        for text, _, closing_slash, tag_name, attributes in TOKEN.findall(html):
            if text:
                self.texts.append(unescape(text))
            tag = tag_name.lower()
            if closing_slash:
                while open_tag_counts[tag]:
                    closed, current = current, current.parent
                    closed.end = len(self.texts)
                    open_tag_counts[closed.tag] -= 1
                    if closed.tag == tag:
                        break
            elif tag and tag not in VOID_TAGS:
                current = Element(tag, attributes, current, len(self.texts))
                self.elements.append(current)
                if attributes.endswith("/") and _is_self_closing(attributes):
                    current.end, current = current.start, current.parent
                else:
                    open_tag_counts[tag] += 1

    def text(self, element: Element | None) -> str | None:
        return element and "".join(self.texts[element.start : element.end])


def _is_self_closing(attributes: str) -> bool:
    """Return whether the trailing slash closes the tag rather than ending an unquoted attribute value."""
    return (
        not any(value.endswith("/") for _, value in ATTRIBUTE.findall(attributes)[-1:])
        or attributes[-2].isspace()
    )


def extract_page_texts(html: str) -> dict:
    """Extract the `PAGE_TEXTS_SCHEMA` fields from one page."""
    page = Page(html)
    cells = [element for element in page.elements if element.tag in ("th", "td")]
    rows = [element for element in page.elements if element.tag == "tr"]

    cell_iter = iter(cells)
    country_label = next(
        (
            cell
            for cell in cell_iter
            if cell.is_a(*ROW_PARTS["label"]) and page.text(cell) == "Country"
        ),
        None,
    )
    country_cell = next(
        (
            cell
            for cell in cell_iter
            if cell.is_a(*ROW_PARTS["cell"]) and cell.parent is country_label.parent
        ),
        None,
    )

    population_index = (
        page.texts.index("Population") if "Population" in page.texts else sys.maxsize
    )

    parts_by_row = {row: dict.fromkeys(ROW_PARTS) for row in rows if row.in_box}
    for part, selector in ROW_PARTS.items():
        for cell in cells:
            row = cell.row if cell.is_a(*selector) else None
            while row in parts_by_row and parts_by_row[row][part] is None:
                parts_by_row[row][part] = page.text(cell)
                row = row.row

    return {
        "country_pieces": country_cell
        and page.texts[country_cell.start : country_cell.end],
        "geo_text": page.text(
            next(
                (element for element in page.elements if element.is_a("span", "geo")),
                None,
            )
        ),
        "population_cell": page.text(
            next(
                (
                    cell
                    for cell in cells
                    if cell.tag == "td" and cell.start > population_index
                ),
                None,
            )
        ),
        "population_row": page.text(
            next(
                (
                    row
                    for row in reversed(rows)
                    if row.start <= population_index < row.end
                ),
                None,
            )
        ),
        "box_rows": list(parts_by_row.values()),
    }


def parse_html_pages(pages_df: DataFrame) -> DataFrame:
    """Replace the non-null `html` column with the columns of `PAGE_TEXTS_SCHEMA`.

    Arrow batches are capped at `ARROW_BATCH_BYTES`, as they would otherwise hold up to 10,000 pages. Spark reads
    this config at execution time, so it must stay set. A value already set by the caller is preserved.
    """
    conf = pages_df.sparkSession.conf
    conf.set(
        ARROW_BATCH_BYTES_CONF, conf.get(ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))
    )
    texts_schema = StructType.fromDDL(PAGE_TEXTS_SCHEMA)
    arrow_type = to_arrow_type(texts_schema)
    output_schema = StructType([*pages_df.drop("html").schema, *texts_schema])

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_PER_SLICE):
                chunk = batch.slice(start, PAGES_PER_SLICE)
                parsed = pa.array(
                    [extract_page_texts(html.as_py()) for html in chunk["html"]],
                    arrow_type,
                )
                yield pa.RecordBatch.from_arrays(
                    [*chunk.drop_columns("html").columns, *parsed.flatten()],
                    output_schema.names,
                )

    return pages_df.mapInArrow(parse_batches, output_schema)
