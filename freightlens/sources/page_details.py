"""Named details of saved quote pages: values of tables, of labelled lists and of marked elements."""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

# Elements whose class or ``data-test`` attribute tells what they hold.
MARKED_DETAILS = {
    "quote-notes": "Notes",
    "offer-departure-date": "offer_departure_date",
    "offer-arrival-date": "offer_arrival_date",
    "offer-transit-time": "offer_transit_time",
    "offer-transit-hours": "offer_transit_time_hours",
}
_CELLS = ("th", "td", "dt", "dd")
_EMPTY = ("br", "hr", "img", "input", "link", "meta", "wbr")
_HIDDEN = ("script", "style")


class PageDetails(HTMLParser):
    """Collects ``found``: the first value that isn't blank of every detail.

    A table cell is named ``heading | row | column``: by the table's first heading, the first cell of
    its row and the heading of its column. In a list of terms, a term names the text after it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: dict[str, str] = {}
        self._open: list[tuple[str, str | None, list[str]]] = []
        self._heading: list[str] = []
        self._row: list[str] = []
        self._headed, self._term = False, ""
        self.feed(html)
        self.close()
        while self._open:
            self._close_last()

    def _add(self, name: str, value: str) -> None:
        if name and value:
            self.found.setdefault(name, value)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _EMPTY:
            self.handle_data(" ")
            return
        if tag in (*_CELLS, "tr"):  # ends an earlier cell whose end tag was left out
            while self._open and self._open[-1][0] in _CELLS:
                self._close_last()
        if tag == "table":
            self._heading = []
        if tag == "tr":
            self._row, self._headed = [], True
        marks = [mark for name, value in attrs if name in ("class", "data-test") for mark in (value or "").split()]
        self._open.append((tag, next((MARKED_DETAILS[mark] for mark in marks if mark in MARKED_DETAILS), None), []))

    def handle_data(self, data: str) -> None:
        if not any(tag in _HIDDEN for tag, _, _ in self._open):
            for tag, field, text in self._open:
                if field or tag in _CELLS:
                    text.append(data)

    def handle_endtag(self, tag: str) -> None:
        if any(tag == opened for opened, _, _ in self._open):
            while self._close_last() != tag:
                pass

    def _close_last(self) -> str:
        tag, field, parts = self._open.pop()
        text = " ".join("".join(parts).split())
        self._add(field or "", text)
        if tag in ("th", "td"):
            self._row.append(text)
            self._headed &= tag == "th"
        elif tag == "dt":
            self._term = text
        elif tag == "dd":
            self._add(self._term, text)
        elif tag == "tr" and self._row:
            if self._headed and not self._heading:
                self._heading = self._row
            elif self._heading and self._row[0]:
                for column, value in list(zip(self._heading, self._row))[1:]:
                    self._add(f"{self._heading[0]} | {self._row[0]} | {column}", value)
        return tag


def page_details(pages: DataFrame) -> DataFrame:
    """``capture_id, field, value`` for every detail of ``pages(capture_id, html)`` that isn't blank.

    Values are text as a reader sees it, white space of any kind as one space. A page without html
    has no details.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (capture_id, field, value)
                for capture_id, html in zip(batch["capture_id"], batch["html"])
                for field, value in PageDetails(html or "").found.items()
            ]
            yield pd.DataFrame(rows, columns=["capture_id", "field", "value"])

    return pages.select("capture_id", "html").mapInPandas(read, "capture_id long, field string, value string")
