"""Filings of a download folder, for the tickers of a configuration file."""

import pytest

from marketlake.plans.filings import ingest_from_disk
from marketlake.sources.folder import configured_tickers

TEXT = "COMPANY-CONFORMED-NAME: {}\n<p>Revenue rose</p>" + " and rose" * 200


def put(folder, path, text):
    target = folder / "sec-edgar-filings" / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_text(text)


def test_accessions_of_listed_symbols(spark, tmp_path):
    put(tmp_path, "AA/10-K/0001/_main.txt", TEXT.format("Hidden by name"))
    put(tmp_path, "AA/10-K/0001/small.htm", "<p>small</p>")
    put(tmp_path, "AA/10-K/0002/a b%20.html", TEXT.format("Odd name"))
    put(tmp_path, "AA/10-K/0003/numbers.txt", "1 2 3 " * 300)
    put(tmp_path, "AA/10-K/stray.txt", TEXT.format("Stray"))
    put(tmp_path, "AA/10-K/0004/deeper/x.txt", TEXT.format("Stray"))
    put(tmp_path, "AA/4/0005/x.txt", TEXT.format("Other form"))
    put(tmp_path, "$B /8-K/0001/x.txt", TEXT.format("Same number, later in the list"))
    put(tmp_path, "$B /8-K/0003/x.txt", TEXT.format("First usable one"))
    put(tmp_path, "CC/8-K/0009/x.txt", TEXT.format("Not listed"))
    config = tmp_path / "config.yaml"
    config.write_text('{"tickers": ["none", "aa", "$b ", "AA", "../AA"]}')
    got = ingest_from_disk(spark, str(config), str(tmp_path), table=f"{tmp_path}/table")
    assert sorted((r.accession_number, r.ticker, r.company_name) for r in got.collect()) == [
        ("0001", "AA", "Hidden by name"), ("0002", "AA", "Odd name"), ("0003", "$B ", "First usable one")]


@pytest.mark.parametrize("text", ["{}", '{"tickers": []}', '{"tickers": null}', "[]"])
def test_no_tickers_give_a_warning_and_no_rows(spark, tmp_path, caplog, text):
    config = tmp_path / "config.yaml"
    config.write_text(text)
    assert ingest_from_disk(spark, str(config), str(tmp_path)).count() == 0 and "lists no tickers" in caplog.text


def test_ticker_list_in_yaml(tmp_path):
    pytest.importorskip("yaml")
    config = tmp_path / "config.yaml"
    config.write_text("other: 1\ntickers:\n  - AAPL  # a comment\n  - 'BRK.B'\n  - ON\n")
    assert configured_tickers(str(config)) == ["AAPL", "BRK.B", "ON"]
