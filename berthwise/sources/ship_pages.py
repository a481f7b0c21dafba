"""Parsing of stored vessel registry pages into (label, cell values).

Runs inside Spark tasks over Arrow batches (see ``berthwise.plans.pages``); the
per-page work is the standard library's ``html.parser``, which tolerates the
broken markup found on real pages.
"""

from __future__ import annotations

from berthwise.functions.markup import TolerantParser

CONTAINER = {"tag": "div", "class": "ship-info-container", "style": "position: relative;"}
TABLE = {"tag": "table", "class": "table ship-info", "style": "min-height: 710px;"}

# Elements that never hold content, so they never get an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _matches(tag: str, attrs: list[tuple[str, str | None]], spec: dict[str, str]) -> bool:
    if tag != spec["tag"]:
        return False
    a = dict(attrs)
    return a.get("class") == spec["class"] and a.get("style") == spec["style"]


class _ShipInfoParser(TolerantParser):
    """Finds the first matching container, its first matching table, and that table's rows."""

    def __init__(self, container: dict[str, str], table: dict[str, str]):
        super().__init__(convert_charrefs=True)
        self.container_spec = container
        self.table_spec = table
        self.in_container = False
        self.container_found = False
        self.container_done = False
        self.depth = 0
        self.table_found = False
        self.table_done = False
        self.table_depth = 0
        self.rows: list[tuple[list[str], list[str]]] = []
        self.row: tuple[list[str], list[str]] | None = None
        self.cell: tuple[str, list[str]] | None = None

    def _close_cell(self) -> None:
        if self.cell is not None:
            kind, parts = self.cell
            if self.row is None:
                self.row = ([], [])
            (self.row[0] if kind == "th" else self.row[1]).append("".join(parts).strip())
            self.cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def _close_table(self) -> None:
        self._close_row()
        self.table_done = True

    def handle_starttag(self, tag, attrs):
        if self.container_done:
            return
        if not self.container_found:
            if _matches(tag, attrs, self.container_spec):
                self.container_found = True
                self.in_container = True
                self.depth = 1
            return
        if tag == self.container_spec["tag"]:
            self.depth += 1
        if self.table_done:
            return
        if not self.table_found:
            if _matches(tag, attrs, self.table_spec):
                self.table_found = True
                self.table_depth = 1
            return
        if tag == "table":
            self.table_depth += 1
            return
        if self.table_depth > 1 or tag in _VOID:
            return
        if tag == "tr":
            self._close_row()
            self.row = ([], [])
        elif tag in ("th", "td"):
            self._close_cell()
            self.cell = (tag, [])

    def handle_startendtag(self, tag, attrs):
        # a self-closed tag opens nothing
        if not self.container_found and _matches(tag, attrs, self.container_spec):
            self.container_found = True
            self.container_done = True

    def handle_endtag(self, tag):
        if not self.in_container or self.container_done:
            return
        if tag == self.container_spec["tag"]:
            self.depth -= 1
            if self.depth == 0:
                if self.table_found and not self.table_done:
                    self._close_table()
                self.container_done = True
            return
        if not self.table_found or self.table_done:
            return
        if tag == "table":
            self.table_depth -= 1
            if self.table_depth == 0:
                self._close_table()
            return
        if self.table_depth > 1:
            return
        if tag in ("th", "td"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.cell is not None and not self.table_done:
            self.cell[1].append(data)


def parse_ship_info(
    html: str, container: dict[str, str] = CONTAINER, table: dict[str, str] = TABLE
) -> tuple[str | None, list[tuple[str, int, str]]]:
    """Return (reject reason or None, [(label, pos, value)]) for one page.

    Rows need at least one th and one td; the label is the first th's text and a
    repeated label keeps its last row. Labels with unequal cell counts reject the
    page as 'ragged'.
    """
    parser = _ShipInfoParser(container, table)
    parser.feed(html)
    parser.close()
    if parser.table_found and not parser.table_done:
        parser._close_table()
    if not parser.container_found:
        return "no_container", []
    if not parser.table_found:
        return "no_table", []
    labelled: dict[str, list[str]] = {}
    for ths, tds in parser.rows:
        if ths and tds:
            labelled.pop(ths[0], None)
            labelled[ths[0]] = tds
    if not labelled:
        return "empty_table", []
    if len({len(v) for v in labelled.values()}) > 1:
        return "ragged", []
    return None, [(label, pos, value) for label, cells in labelled.items() for pos, value in enumerate(cells)]
