"""Figures in tables: what counts as one, signs, labels, nesting, and every stored filing against the standard parser."""

import html
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from marketlake.functions.text import visible_markup

from marketlake.operators.figures import figures_of, table_rows
from marketlake.plans.filings import _all_primary_docs, filing_figures


@pytest.mark.parametrize("cell, want", [
    ("1,234", (1234.0, False)), ("$ (1,234.5)", (-1234.5, False)), ("-.5%", (-0.5, True)), ("( 12 )%", (-12.0, True)), ("&#160;7&nbsp;", (7.0, False)),
    ("<b>1</b>2", None), ("12,34", None), ("1.", None), ("2026-01-05", None), ("n/a", None), ("", None), ("%", None), ("3 - ", (3.0, False)), ("٣", None)])
def test_cells(cell, want):
    assert [f[4:] for f in figures_of(f"<table><tr><td>Sales</td><td>{cell}</td></tr></table>")] == ([want] if want else [])


def test_numbers_labels_and_nested_tables():
    markup = """1 <td>9</td> <TABLE><tr><th>2025<th>Year</th><tr></tr><tr><td>(3<td>)%</td><td><table><td>4</td></table>5</td>
                <td>Total &amp; rest</td></tr></table><table><tr><td>6"""
    assert [*figures_of(markup)] == [(0, 0, 0, "Year", 2025.0, False), (1, 0, 0, "", 4.0, False), (0, 2, 0, "Total & rest", -3.0, True),
                                     (0, 2, 2, "Total & rest", 5.0, False), (2, 0, 0, "", 6.0, False)]


class Rows(HTMLParser):
    """Cell texts of tables without nesting, by the standard library's tokenizer."""

    def __init__(self, text):
        super().__init__()
        self.rows, self.open = [], False
        self.feed(text)

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
        self.open = tag in ("td", "th") or self.open and tag != "tr"
        if tag in ("td", "th"):
            self.rows[-1].append("")

    def handle_endtag(self, tag):
        self.open = self.open and tag not in ("td", "th", "tr", "table")

    def handle_data(self, data):
        if self.open:
            self.rows[-1][-1] += data


def test_stored_filings(spark, sf001):
    for row in _all_primary_docs(spark, sf001).select(visible_markup(F.col("text")).alias("t")).collect():
        want = [[c.split() for c in r] for r in Rows(row.t).rows if r]
        assert [[html.unescape(re.sub("<[^>]*>", "", c)).split() for c in cells] for _, _, cells in table_rows(row.t)] == want
    got = filing_figures(spark, sf001)
    assert got.columns == ["accession_number", "table_no", "row_no", "cell_no", "ticker", "label", "value", "percent"]
    assert got.count() == got.select("accession_number", "table_no", "row_no", "cell_no").distinct().count() > 0
