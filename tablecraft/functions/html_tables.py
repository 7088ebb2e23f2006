"""Table rows of HTML pages, parsed with the standard library's tolerant HTML parser.

A cell's text is trimmed and empty cells are dropped. Rows inside a ``<tbody>``
with an ``id`` form one row group: the group's rows are merged into a single
row whose cells follow in document order. Rows outside such a group stand alone.
Unclosed cells and rows are closed by the next row or the end of the table.
"""

from __future__ import annotations

from html.parser import HTMLParser


class _Rows(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple[str | None, list[str]]] = []
        self.group: str | None = None
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def _close_cell(self) -> None:
        if self.cell is not None and self.row is not None:
            text = "".join(self.cell).strip()
            if text:
                self.row.append(text)
        self.cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self.row is not None and self.row:
            self.rows.append((self.group, self.row))
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag == "tbody":
            self._close_row()
            self.group = dict(attrs).get("id") or None
        elif tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("tbody", "table"):
            self._close_row()
            self.group = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def table_rows(html: str | None) -> list[tuple[str | None, list[str]]]:
    """(row group id or None, cells) per output row, continuation rows of a group merged."""
    if not html:
        return []
    parser = _Rows()
    parser.feed(html)
    parser.close()
    parser._close_row()
    merged: list[tuple[str | None, list[str]]] = []
    for group, cells in parser.rows:
        if group is not None and merged and merged[-1][0] == group:
            merged[-1][1].extend(cells)
        else:
            merged.append((group, list(cells)))
    return merged


class NamedRow:
    """One ``<tr>``: where it stands, its classes, its first link, and the text of each named cell (None if blank)."""

    def __init__(self, table_class: str, group: str | None, classes: str):
        self.table_class, self.group, self.classes = table_class, group, classes
        self.link: str | None = None
        self.cells: dict[str, str | None] = {}


class _NamedRows(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[NamedRow] = []
        self.table_class, self.group = "", None
        self.row: NamedRow | None = None
        self.name: str | None = None
        self.text: list[str] = []

    def close_cell(self) -> None:
        if self.row is not None and self.name is not None:
            self.row.cells.setdefault(self.name, "".join(self.text).strip() or None)
        self.name = None

    def close_row(self) -> None:
        self.close_cell()
        self.row = None

    def handle_starttag(self, tag, attrs):
        values = dict(attrs)
        if tag == "table":
            self.close_row()
            self.table_class, self.group = values.get("class") or "", None
        elif tag == "tbody":
            self.close_row()
            self.group = values.get("id")
        elif tag == "tr":
            self.close_row()
            self.row = NamedRow(self.table_class, self.group, values.get("class") or "")
            self.rows.append(self.row)
        elif tag == "td":
            self.close_cell()
            self.name, self.text = values.get("data-th"), []
        elif tag == "a" and self.row is not None and self.row.link is None:
            self.row.link = values.get("href")

    def handle_endtag(self, tag):
        if tag == "td":
            self.close_cell()
        elif tag in ("tr", "tbody", "table"):
            self.close_row()

    def handle_data(self, data):
        if self.name is not None:
            self.text.append(data)


def named_rows(html: str | None) -> list[NamedRow]:
    """All table rows of a page in order, with the cells that a ``data-th`` attribute names."""
    parser = _NamedRows()
    parser.feed(html or "")
    parser.close()
    parser.close_row()
    return parser.rows
