"""Tables out of stored web pages.

Flat HTML tables are taken apart with native regular expressions, so extraction runs in
the JVM over any number of pages. Pages whose tables nest other tables can go through
``extract_nested_tables``, which parses each page with the standard library's HTML
parser inside ``mapInPandas``.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import share_package

_TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"
_HEADER_CELL = r"(?is)<th\b"


def cell_text(c: Column) -> Column:
    """Cell markup to text: tags removed, common entities decoded, white space collapsed and trimmed."""
    text = F.regexp_replace(c, r"(?s)<[^>]*>", " ")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def extract_html_table(pages: DataFrame, id_col: str, html_col: str, index: int = 0) -> DataFrame:
    """Rows of the ``index``-th (0-based) table of every page: id, row number, header flag, cells."""
    tables = F.regexp_extract_all(F.col(html_col), F.lit(_TABLE), 1)
    table = F.get(tables, index)
    rows = pages.select(id_col, F.posexplode(F.regexp_extract_all(table, F.lit(_ROW), 1)).alias("row_number", "_row"))
    return rows.select(
        id_col,
        F.col("row_number").cast("int").alias("row_number"),
        F.col("_row").rlike(_HEADER_CELL).alias("is_header"),
        F.transform(F.regexp_extract_all(F.col("_row"), F.lit(_CELL), 1), cell_text).alias("cells"),
    )


class _TableParser(HTMLParser):
    """Collects the rows of every table in document order; a nested table's text belongs to
    the nested table, not to the outer cell that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self.headers: dict[int, set[int]] = {}
        self._open: list[dict] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            rows: list[list[str]] = []
            self.tables.append(rows)
            self._open.append({"rows": rows, "cell": None})
        elif not self._open:
            return
        elif tag == "tr":
            self._open[-1]["rows"].append([])
            self.headers.setdefault(id(self._open[-1]["rows"]), set())
        elif tag in ("td", "th"):
            top = self._open[-1]
            if not top["rows"]:
                top["rows"].append([])
            if tag == "th":
                self.headers.setdefault(id(top["rows"]), set()).add(len(top["rows"]) - 1)
            top["cell"] = []

    def handle_endtag(self, tag):
        if not self._open:
            return
        top = self._open[-1]
        if tag in ("td", "th") and top["cell"] is not None:
            top["rows"][-1].append(" ".join("".join(top["cell"]).split()))
            top["cell"] = None
        elif tag == "table":
            if top["cell"] is not None:
                top["rows"][-1].append(" ".join("".join(top["cell"]).split()))
            self._open.pop()

    def handle_data(self, data):
        if self._open and self._open[-1]["cell"] is not None:
            self._open[-1]["cell"].append(data)


def extract_nested_tables(pages: DataFrame, id_col: str, html_col: str, index: int = 0) -> DataFrame:
    """As ``extract_html_table`` for pages with nested tables, parsed per Arrow batch of pages."""

    def parse(batches):
        for pdf in batches:
            out = []
            for pid, html in zip(pdf[id_col], pdf[html_col]):
                parser = _TableParser()
                parser.feed(html or "")
                if index < len(parser.tables):
                    rows = parser.tables[index]
                    header_rows = parser.headers.get(id(rows), set())
                    for i, cells in enumerate(rows):
                        out.append((pid, i, i in header_rows, cells))
            yield pd.DataFrame(out, columns=[id_col, "row_number", "is_header", "cells"])

    share_package(pages.sparkSession)
    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, html_col).mapInPandas(parse, f"{id_col} {id_type}, row_number int, is_header boolean, cells array<string>")


def has_nested_table(html: Column) -> Column:
    """True when some table opens inside another: two openings with no closing between them."""
    segments = F.split(F.lower(html), "</table")
    return F.exists(segments, lambda seg: F.size(F.split(seg, "<table")) > 2)


def extract_tables(pages: DataFrame, id_col: str, html_col: str, index: int = 0) -> DataFrame:
    """Rows of the ``index``-th table of every page: flat pages in the JVM, nested ones in Python."""
    nested = F.coalesce(has_nested_table(F.col(html_col)), F.lit(False))
    flat = extract_html_table(pages.filter(~nested), id_col, html_col, index)
    deep = extract_nested_tables(pages.filter(nested), id_col, html_col, index)
    return flat.unionByName(deep)
