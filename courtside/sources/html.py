"""HTML extraction from stored pages, run inside Spark tasks with a Python UDF.

The helper is a small event parser over the standard library's
``html.parser``: it tolerates unclosed and truncated markup, decodes
entities, and emits plain records.  It only turns markup into rows; every
decision about those rows (which page, which table, which link) is made by
DataFrame operators afterwards.

Two record shapes come out:

* table rows – one record per body row of every table outside a scoreboard
  block, with the cell texts, the header of each cell's column and each
  cell's links.  A table without body rows gives one record with a NULL
  ``row_no`` and empty arrays.  Emitting whole rows (not cells) lets roster and statistics
  rows be built without regrouping cells through a shuffle.
* options    – one record per ``<option>`` of the first ``<select>`` after a
  ``<label>`` whose trimmed text is one of the wanted labels.
"""

from __future__ import annotations

import json
import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parser travels with the task closure, so Python workers need only the
# standard library, not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK = T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])

TABLE_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("table_class", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(T.ArrayType(LINK))),
])

OPTIONS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("option_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Elements that never have content or an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
SKIP_CLASS = "scoreboard"
NAV_LABELS = ("Year:", "Season:", "League:")


RECORDS = 200  # records that a page's parser holds as objects before they become text

_TABLE_TAGS = {"table", "thead", "tr", "td", "th", "a", "label", "select", "option"}


class _PageParser(HTMLParser):
    def __init__(self, page_id: int, labels: tuple[str, ...], skip_class: str | None):
        super().__init__(convert_charrefs=True)
        self.page_id = page_id
        self.labels = labels
        self.skip_class = skip_class
        self.stack: list[tuple[str, bool]] = []   # (tag, opened a skipped block)
        self.open_count: dict[str, int] = {}       # open elements per tag name
        self.skip_depth = 0
        self.ignore_text = 0                       # inside script/style
        self.table_count = 0
        self.tables: list[dict] = []               # open tables, innermost last
        self.cell: dict | None = None              # open cell of the innermost kept table
        self.rows: list[dict] = []
        self.options: list[dict] = []
        self.label_text: list[str] | None = None
        self.pending_labels: list[str] = []
        self.select_labels: list[str] | None = None
        self.option: dict | None = None
        self.option_no = 0

    # -- element bookkeeping -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        skipped = False
        if attrs and self.skip_class and tag not in _VOID:
            for name, value in attrs:
                if name == "class" and value and self.skip_class in value.split():
                    self.skip_depth += 1
                    skipped = True
                    break
        if tag not in _VOID:
            self.stack.append((tag, skipped))
            self.open_count[tag] = self.open_count.get(tag, 0) + 1
        if tag not in _TABLE_TAGS:
            if tag in ("script", "style"):
                self.ignore_text += 1
            return
        a = dict(attrs) if attrs else {}
        if tag == "table":
            self._open_table(a)
        elif tag == "thead":
            if self.tables:
                self.tables[-1]["in_head"] = True
        elif tag == "tr":
            self._close_row()
            if self.tables:
                self.tables[-1]["row"] = {"cells": [], "in_head": self.tables[-1]["in_head"]}
        elif tag in ("td", "th"):
            self._close_cell()
            t = self._table()
            if t is not None:
                if t["row"] is None:
                    t["row"] = {"cells": [], "in_head": t["in_head"]}
                t["cell"] = {"th": tag == "th", "text": [], "links": [], "link": None}
                self.cell = t["cell"]
        elif tag == "a":
            if self.cell is not None:
                self.cell["link"] = {"href": a.get("href"), "text": []}
        elif tag == "label":
            self.label_text = []
        elif tag == "select":
            self.select_labels = self.pending_labels or None
            self.pending_labels = []
            self.option_no = 0
        elif tag == "option":
            self._close_option()
            if self.select_labels:
                self.option = {"value": a.get("value"), "text": []}

    def handle_endtag(self, tag):
        if tag in _VOID or not self.open_count.get(tag):
            return
        while self.stack:
            t, skipped = self.stack.pop()
            self.open_count[t] -= 1
            if t in _TABLE_TAGS or t in ("script", "style"):
                self._end(t)
            if skipped:
                self.skip_depth -= 1
            if t == tag:
                break

    def _end(self, tag):
        if tag in ("script", "style"):
            self.ignore_text = max(0, self.ignore_text - 1)
        elif tag == "table":
            self._close_table()
        elif tag == "thead":
            if self.tables:
                self.tables[-1]["in_head"] = False
        elif tag == "tr":
            self._close_row()
        elif tag in ("td", "th"):
            self._close_cell()
        elif tag == "a":
            cell = self.cell
            if cell is not None and cell["link"] is not None:
                link = cell["link"]
                cell["links"].append({"href": link["href"],
                                      "text": "".join(link["text"]).strip()})
                cell["link"] = None
        elif tag == "label":
            if self.label_text is not None:
                text = "".join(self.label_text).strip()
                if text in self.labels:
                    self.pending_labels.append(text)
            self.label_text = None
        elif tag == "option":
            self._close_option()
        elif tag == "select":
            self._close_option()
            self.select_labels = None

    def handle_data(self, data):
        if self.ignore_text:
            return
        cell = self.cell
        if cell is not None:
            cell["text"].append(data)
            if cell["link"] is not None:
                cell["link"]["text"].append(data)
        if self.label_text is not None:
            self.label_text.append(data)
        if self.option is not None:
            self.option["text"].append(data)

    # -- tables --------------------------------------------------------------
    def _table(self):
        return self.tables[-1] if self.tables and self.tables[-1]["kept"] else None

    def _sync_cell(self):
        t = self._table()
        self.cell = t["cell"] if t is not None else None

    def _open_table(self, a):
        kept = self.skip_depth == 0
        t = {"kept": kept, "class": a.get("class"), "in_head": False, "row": None,
             "cell": None, "headers": None, "body_rows": 0, "no": None}
        if kept:
            t["no"] = self.table_count
            self.table_count += 1
        self.tables.append(t)
        self._sync_cell()

    def _close_cell(self):
        t = self._table()
        if t is None or t["cell"] is None:
            return
        cell = t["cell"]
        if cell["link"] is not None:
            link = cell["link"]
            cell["links"].append({"href": link["href"], "text": "".join(link["text"]).strip()})
            cell["link"] = None
        if t["row"] is None:
            t["row"] = {"cells": [], "in_head": t["in_head"]}
        t["row"]["cells"].append({"th": cell["th"], "text": "".join(cell["text"]).strip(),
                                  "links": cell["links"]})
        t["cell"] = None
        self.cell = None

    def _close_row(self):
        t = self._table()
        if t is None:
            return
        self._close_cell()
        row = t["row"]
        t["row"] = None
        if not row or not row["cells"]:
            return
        cells = row["cells"]
        if row["in_head"] or all(c["th"] for c in cells):
            t["headers"] = [c["text"] for c in cells]
            return
        heads = t["headers"] or []
        self.rows.append({
            "page_id": self.page_id, "table_no": t["no"], "table_class": t["class"],
            "row_no": t["body_rows"],
            "headers": [*heads, *[None] * (len(cells) - len(heads))],  # also those beyond a short row
            "texts": [c["text"] for c in cells],
            "links": [c["links"] for c in cells],
        })
        t["body_rows"] += 1

    def _close_table(self):
        if not self.tables:
            return
        self._close_row()
        t = self.tables.pop()
        self._sync_cell()
        if t["kept"] and t["body_rows"] == 0:
            # A table without body rows is still reported, so that callers can
            # tell an empty listing from a page without a table.
            self.rows.append({"page_id": self.page_id, "table_no": t["no"],
                              "table_class": t["class"], "row_no": None,
                              "headers": [], "texts": [], "links": []})

    def _close_option(self):
        if self.option is not None and self.select_labels:
            self.option_no += 1
            text = "".join(self.option["text"]).strip()
            for label in self.select_labels:
                self.options.append({"page_id": self.page_id, "label": label,
                                     "option_no": self.option_no, "text": text,
                                     "value": self.option["value"]})
        self.option = None

    def finish(self):
        try:
            self.close()
        except Exception:
            pass
        self._close_option()
        while self.tables:
            self._close_table()


class _Texts:
    """Takes records and keeps them as JSON texts of up to ``RECORDS`` records each.

    A text names the ``own`` fields per record and the others, which its records share, once.
    """

    def __init__(self, own: tuple[str, ...]):
        self.own = own
        self.texts: list[str] = []
        self.shared: dict = {}
        self.open: list[dict] = []

    def append(self, record: dict) -> None:
        shared = {name: value for name, value in record.items() if name not in self.own}
        if shared != self.shared or len(self.open) == RECORDS:
            self.close()
            self.shared = shared
        self.open.append({name: record[name] for name in self.own})

    def close(self) -> list[str]:
        if self.open:
            self.texts.append(json.dumps({**self.shared, "records": self.open}, separators=(",", ":")))
            self.open = []
        return self.texts


def _parse(parser: _PageParser, html: str | None) -> None:
    if html is None:
        return
    try:
        parser.feed(html)
    except Exception:
        pass
    parser.finish()


def parse_page(page_id: int, html: str | None, labels: tuple[str, ...] = NAV_LABELS,
               skip_class: str | None = SKIP_CLASS) -> tuple[list[dict], list[dict]]:
    """Table rows and navigation options of one page; malformed markup yields what parses."""
    p = _PageParser(page_id, labels, skip_class)
    _parse(p, html)
    return p.rows, p.options


def record_texts(page_id: int, html: str | None, kind: str, own: tuple[str, ...],
                 labels: tuple[str, ...] = (), skip_class: str | None = None) -> list[str]:
    """The page's ``rows`` or ``options`` as JSON texts.

    A roster page lists every player of a league, so its records are never
    all held as objects, which would take many times the page's memory.
    """
    p = _PageParser(page_id, labels, skip_class)
    found = _Texts(own)
    setattr(p, kind, found)
    _parse(p, html)
    return found.close()


def spread(crawl: DataFrame) -> DataFrame:
    """Spread a crawl table over the task slots if its scan has fewer partitions.

    Parsing is bound by the CPU, so a crawl in one small file would keep one
    task busy.  A larger one stays where it is: its pages are parsed in the
    scan's tasks, and no HTML is shuffled.
    """
    slots = crawl.sparkSession.sparkContext.defaultParallelism
    return crawl if crawl.rdd.getNumPartitions() >= slots else crawl.repartition(slots, "page_id")


def _records(pages: DataFrame, kind: str, record: T.StructType, own: tuple[str, ...],
             labels: tuple[str, ...] = (), skip_class: str | None = None) -> DataFrame:
    """All ``rows`` or ``options`` of ``pages`` (``page_id``, ``html``).

    Runs in the scan's tasks: no shuffle, and only the two needed columns
    cross into Python.  A plain UDF gets a hundred pages at a time; Arrow
    batches would hold thousands of them in every task's memory.  Records
    leave Python as JSON texts, together about as long as the page, and are
    read one text at a time: as objects, they would take many times that.
    """
    found = F.udf(lambda page_id, html: record_texts(page_id, html, kind, own, labels, skip_class),
                  T.ArrayType(T.StringType()), useArrow=False)
    text = T.StructType([f for f in record if f.name not in own] + [
        T.StructField("records", T.ArrayType(T.StructType([record[name] for name in own])))])
    return (pages.select(F.explode(found("page_id", "html")).alias("_text"))
                 .select(F.from_json("_text", text, {"maxStringLen": str(2**31 - 1)}).alias("_text")).select("_text.*")
                 .withColumn("_record", F.explode("records"))
                 .select(*[F.col(f"_record.{name}" if name in own else name) for name in record.names]))


def table_rows(pages: DataFrame, skip_class: str | None = SKIP_CLASS) -> DataFrame:
    """One record per body row of every table on ``pages`` (``page_id``, ``html``)."""
    return _records(pages, "rows", TABLE_ROWS, ("row_no", "texts", "links"), skip_class=skip_class)


def options(pages: DataFrame, labels: tuple[str, ...] = NAV_LABELS) -> DataFrame:
    """One record per option of the select following each wanted label."""
    return _records(pages, "options", OPTIONS, ("option_no", "text", "value"), labels)
