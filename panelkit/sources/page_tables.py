"""Tables of stored web pages as rows, with nested tables and cells that span several slots."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Browsers take no wider cells than this.
MAX_COLUMNS = 1000
# Slots sent on at a time.
BATCH_SLOTS = 10_000


class _Table:
    """Slots of one table as (row, column, cell); a cell is its parts of text and whether it is a header."""

    def __init__(self):
        self.slots: list[tuple[int, int, tuple[list[str], bool]]] = []
        self.row, self.cell = 0, None
        self.taken: set[int] = set()
        # cells from rows above by column, with the number of rows that they still cover
        self.hanging: dict[int, tuple[tuple[list[str], bool], int]] = {}

    def start_row(self) -> None:
        self.row, self.cell, self.taken = self.row + 1, None, set(self.hanging)
        self.slots += [(self.row, column, cell) for column, (cell, _) in self.hanging.items()]
        self.hanging = {column: (cell, left - 1) for column, (cell, left) in self.hanging.items() if left > 1}

    def start_cell(self, header: bool, width: int, height: int) -> None:
        self.cell = ([], header)
        first = next(c for c in range(1, len(self.taken) + 2) if c not in self.taken)
        for column in set(range(first, first + width)) - self.taken:
            self.taken.add(column)
            self.slots.append((self.row, column, self.cell))
            if height > 1:
                self.hanging[column] = (self.cell, height - 1)


class TableParser(HTMLParser):
    """Collects the tables of a page in the order of their opening tags; text goes to the innermost open cell only."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.open: list[_Table] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            self.open.append(_Table())
            self.tables.append(self.open[-1])
        elif self.open and tag == "tr":
            self.open[-1].start_row()
        elif self.open and tag in ("td", "th"):
            table, given = self.open[-1], dict(attrs)
            if not table.row:
                table.start_row()
            width, height = (int(text) if (text := (given.get(name) or "").strip()).isdecimal() and int(text) else 1 for name in ("colspan", "rowspan"))
            table.start_cell(tag == "th", min(width, MAX_COLUMNS), height)

    def handle_endtag(self, tag: str) -> None:
        if self.open and tag == "table":
            self.open.pop()
        elif self.open and tag in ("td", "th", "tr"):
            self.open[-1].cell = None

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].cell:
            self.open[-1].cell[0].append(data)


def table_slots(html: str) -> Iterator[tuple[int, int, int, str, bool]]:
    """Table number, row, column, text and header flag of every filled slot of a page's tables."""
    parser = TableParser()
    parser.feed(html)
    parser.close()
    for number, table in enumerate(parser.tables, 1):
        for row, column, (parts, header) in table.slots:
            yield number, row, column, " ".join("".join(parts).split()), header


def read_page_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per filled slot of every table: the page's id, ``table_no``, ``row``, ``col``, ``text`` and ``is_header``.

    All numbers start at 1. A cell that spans rows or columns fills each slot that it covers and that is free, down to the
    last row of its table. Text of a table inside a cell belongs to the inner table. Null html gives nothing.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32()] * 3 + [pa.string(), pa.bool_()]
        for batch in batches:
            rows, names = [], [batch.schema.names[0], "table_no", "row", "col", "text", "is_header"]
            flushed = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [batch.schema.field(0).type, *kinds])], names)
            for page, html in zip(*batch.columns):
                for slot in table_slots(html.as_py()):
                    rows.append((page.as_py(), *slot))
                    if len(rows) == BATCH_SLOTS:
                        yield flushed()
                        rows = []
            if rows:
                yield flushed()

    key = pages.schema[id_col].dataType.simpleString()
    return (pages.select(id_col, html_col).filter(f"`{html_col}` is not null")
            .mapInArrow(read, f"`{id_col}` {key}, table_no int, row int, col int, text string, is_header boolean"))
