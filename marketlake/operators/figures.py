"""Figures in the tables of filings, with the labels of their rows."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import TAG, visible_markup

_TABLE_TAG = re.compile(r"(?i)<(/?)(table|tr|td|th)(?=[\s/>])[^>]*>")
_TAG = re.compile(TAG)
# Unicode White_Space.
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# A plain or comma-grouped number, perhaps with decimals, among signs that belong to it.
_FIGURE = re.compile(r"([ $%()-]*)((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?|\.[0-9]+)([ $%()-]*)")

FIGURES = "table_no int, row_no int, cell_no int, label string, value double, percent boolean"


def table_rows(markup: str) -> Iterator[tuple[int, int, list[str]]]:
    """Number of the table, number of its row, and the row's cells, still with markup.

    A nested table's rows and text are its own.  A new cell or row ends one that is not closed.
    """
    open_tables, tables, at = [], 0, 0
    for tag in [*_TABLE_TAG.finditer(markup), None]:
        top = open_tables[-1] if open_tables else None
        if top and top["in_cell"]:
            top["cells"][-1] += markup[at:tag.start() if tag else len(markup)]
        if tag is None:
            break
        at, closes, name = tag.end(), tag[1] == "/", tag[2].lower()
        if name == "table" and not closes:
            open_tables.append({"number": tables, "row": -1, "cells": [], "in_row": False, "in_cell": False})
            tables += 1
        elif top and name in ("td", "th"):
            if not closes:
                if not top["in_row"]:
                    top["row"], top["in_row"] = top["row"] + 1, True
                top["cells"].append("")
            top["in_cell"] = not closes
        elif top:
            if top["cells"]:
                yield top["number"], top["row"], top["cells"]
            top["cells"], top["in_cell"], top["in_row"] = [], False, not closes
            if name == "table":
                open_tables.pop()
            elif not closes:
                top["row"] += 1
    for top in open_tables:
        if top["cells"]:
            yield top["number"], top["row"], top["cells"]


def figures_of(markup: str) -> Iterator[tuple[int, int, int, str, float, bool]]:
    """The figures of a filing's tables, as :data:`FIGURES` names their columns."""
    for table, row, cells in table_rows(markup):
        texts = [_SPACE.sub(" ", html.unescape(_TAG.sub(" ", c))).strip(" ") for c in cells]
        label = next((t for t in texts if any(map(str.isalpha, t))), "")
        for cell, (text, following) in enumerate(zip(texts, [*texts[1:], ""], strict=True)):
            if found := _FIGURE.fullmatch(text):
                before, number, after = found.groups()
                value = float(number.replace(",", ""))
                yield table, row, cell, label, -value if "-" in before or "(" in before else value, "%" in after or following in ("%", ")%")


def filing_figures(docs: DataFrame) -> DataFrame:
    """One row per figure in the tables of each filing (accession_number, ticker, text).

    Values are as printed, never scaled; those in parentheses or after a minus are negative.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for accession, ticker, markup in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = [*figures_of(markup or "")]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.bool_()),
                                                          strict=True)] if rows else []
                if columns:
                    yield pa.RecordBatch.from_arrays([pa.array([accession] * len(rows)), pa.array([ticker] * len(rows)), *columns],
                                                     ["accession_number", "ticker", "table_no", "row_no", "cell_no", "label", "value", "percent"])

    markup = docs.select("accession_number", "ticker", visible_markup(F.col("text")).alias("text"))
    return markup.mapInArrow(run, f"accession_number string, ticker string, {FIGURES}").select(
        "accession_number", "table_no", "row_no", "cell_no", "ticker", "label", "value", "percent")
