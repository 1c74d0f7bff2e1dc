"""The command line runs a report and a job over a landing folder."""

from __future__ import annotations

import pytest

from marketlake.__main__ import main


def test_report_and_ingest_commands(spark, sf0001, workdir, capsys):
    assert main(["report", "daily_returns", "--landing", sf0001, "--out", f"{workdir}/dr"]) == 0
    assert spark.read.parquet(f"{workdir}/dr").count() > 0
    assert main(["ingest", "--landing", sf0001, "--sources", "filings", "--out", f"{workdir}/tables"]) == 0
    assert "SEC Filings" in capsys.readouterr().out


def test_unknown_report_is_an_error(spark, sf0001, workdir):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--landing", sf0001, "--out", f"{workdir}/x"])
