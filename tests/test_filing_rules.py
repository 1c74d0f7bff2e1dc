"""Filing selection, primary file choice, headers, noise and truncation on hand-made files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import filings as ops
from marketlake.plans import filings as filing_plan
from marketlake.sources.filings import file_listing, scan_filing_files

MTIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def files(spark, rows):
    """rows: (path, content bytes or text, length override or None)."""
    data = []
    for path, content, length in rows:
        raw = content.encode() if isinstance(content, str) else content
        data.append((path, MTIME, length if length is not None else len(raw), bytearray(raw)))
    return spark.createDataFrame(data, "path string, modification_time timestamp, length bigint, content binary")


def padded(text, size):
    return text + " " * (size - len(text.encode()))


def test_scan_ignores_stray_paths(spark):
    df = files(spark, [
        ("sec-edgar-filings/AAA/10-K/0001-26-000001/a.htm", "x", None),
        ("sec-edgar-filings/AAA/10-K/0001-26-000001/sub/b.htm", "x", None),
        ("sec-edgar-filings/AAA/.DS_Store", "x", None),
        ("sec-edgar-filings/AAA//0001-26-000001/c.htm", "x", None),
    ])
    assert [r["file_name"] for r in scan_filing_files(df).collect()] == ["a.htm"]


def test_candidates_and_primary_choice(spark):
    acc = "sec-edgar-filings/AAA/10-K/0001-26-000001/"
    other = "sec-edgar-filings/BBB/8-K/0002-26-000002/"
    df = files(spark, [
        (acc + "a.htm", padded("a", 2000), None),
        (acc + "b.txt", padded("b", 3000), None),
        (acc + "c.HTM", padded("c", 9000), None),
        (acc + "d.xml", padded("d", 9000), None),
        (other + "x.txt", padded("x", 1500), None),
        (other + "y.htm", padded("y", 1500), None),
        ("sec-edgar-filings/CCC/10-Q/0003-26-000003/exact.htm", padded("e", 1000), None),
        ("sec-edgar-filings/DDD/10-K-A/0004-26-000004/z.htm", padded("z", 5000), None),
    ])
    cands = ops.filing_candidates(file_listing(df))
    assert sorted(r["path"].rsplit("/", 1)[1] for r in cands.collect()) == ["a.htm", "b.txt", "x.txt", "y.htm"]
    primary = {r["accession_number"]: r["path"].rsplit("/", 1)[1] for r in ops.primary_filing_file(cands).collect()}
    assert primary == {"0001-26-000001": "b.txt", "0002-26-000002": "y.htm"}


def test_latest_filings_rank_and_exact_forms(spark):
    idx = spark.createDataFrame([
        ("AAA", "10-K", "0001-25-000001", dt.date(2025, 2, 1)),
        ("AAA", "10-K", "0001-26-000001", dt.date(2026, 2, 1)),
        ("AAA", "10-K", "0001-26-000001", dt.date(2026, 2, 1)),
        ("AAA", "10-K", "0001-26-000009", None),
        ("AAA", "10-K/A", "0001-26-000002", dt.date(2026, 3, 1)),
        ("BBB", "8-K", "0002-26-000001", None),
    ], "ticker string, filing_type string, accession_number string, listed_date date")
    got = sorted((r["ticker"], r["filing_type"], r["accession_number"], r["rank"])
                 for r in ops.latest_filings(idx, n=2).collect())
    assert got == [("AAA", "10-K", "0001-25-000001", 2), ("AAA", "10-K", "0001-26-000001", 1),
                   ("BBB", "8-K", "0002-26-000001", 1)]


def build(spark, rows, limit=ops.CONTENT_LIMIT):
    docs = filing_plan.primary_documents(files(spark, rows))
    return {r["accession_number"]: r for r in filing_plan.filing_records(docs, None, limit).collect()}


def test_headers_noise_and_truncation(spark):
    a = "sec-edgar-filings/AAA/10-K/0001-26-000001/full-submission.txt"
    b = "sec-edgar-filings/BBB/10-Q/0002-26-000002/primary-document.html"
    c = "sec-edgar-filings/CCC/8-K/0003-26-000003/primary-document.html"
    d = "sec-edgar-filings/DDD/8-K/0004-26-000004/primary-document.html"
    spaced = padded("<SEC-HEADER>\nFILED AS OF DATE: 20251031\n<p>Spaced labels only</p>", 1200)
    tagged = padded("<FILED-AS-OF-DATE>20251031\n<PERIOD-OF-REPORT>:\t20250930\n"
                    "<COMPANY-CONFORMED-NAME>  Acme Widgets Inc  \n<p>Body &amp; more</p>", 1200)
    noise = padded("<p>$1,200 (5%)</p>\n<p>3.5 - 4</p>", 1200)
    long_text = padded("<p>" + "abcdef" * 300 + "</p>", 2000)
    rows = build(spark, [(a, spaced, None), (b, tagged, None), (c, noise, None), (d, long_text, None)], limit=5)
    assert rows["0001-26-000001"]["filed_date"] == "" and rows["0001-26-000001"]["company_name"] == "AAA"
    assert rows["0002-26-000002"]["filed_date"] == "20251031"
    assert rows["0002-26-000002"]["period_of_report"] == "20250930"
    assert rows["0002-26-000002"]["company_name"] == "Acme Widgets Inc"
    assert "0003-26-000003" not in rows
    assert rows["0004-26-000004"]["content"] == "abcde" + ops.TRUNCATION_MARKER
    assert rows["0002-26-000002"]["url"].endswith("CIK=BBB&type=10-K&dateb=&owner=include&count=40")


def test_truncation_boundary(spark):
    df = spark.createDataFrame([("a", "abcde"), ("b", "abcdef")], "accession_number string, clean string")
    got = {r["accession_number"]: (r["content"], r["truncated"]) for r in ops.truncate_content(df, 5).collect()}
    assert got == {"a": ("abcde", False), "b": ("abcde" + ops.TRUNCATION_MARKER, True)}


def test_ingest_filings_keys_are_unique(spark, sf001):
    stored = filing_plan.ingest_filings(spark, sf001)
    assert stored.count() == stored.select("accession_number").distinct().count() > 0
    assert stored.where(F.col("content").isNull() | (F.col("content") == "")).count() == 0


def test_spaced_labels_only_when_asked(spark):
    path = "sec-edgar-filings/AAA/10-K/0001-26-000001/full-submission.txt"
    raw = padded("FILED AS OF DATE:\t\t20251031\nCONFORMED PERIOD OF REPORT:\t20250930\n"
                 "COMPANY CONFORMED NAME:\t\tAcme Corp\n<p>Body</p>", 1500)
    docs = filing_plan.primary_documents(files(spark, [(path, raw, None)]))
    strict = filing_plan.filing_records(docs).first()
    loose = filing_plan.filing_records(docs, spaced_labels=True).first()
    assert (strict["filed_date"], strict["period_of_report"], strict["company_name"]) == ("", "", "AAA")
    assert (loose["filed_date"], loose["period_of_report"], loose["company_name"]) == ("20251031", "20250930", "Acme Corp")


def test_newly_landed_files_are_found_in_the_same_session(spark, sf001, tmp_path):
    """Half of the filing files land, the job runs, then the rest lands in the same folder."""
    for name in ("watchlist", "filing_index"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    all_files = spark.read.parquet(f"{sf001}/filing_files.parquet")
    half = F.pmod(F.xxhash64(F.get(F.split("path", "/"), F.lit(3))), F.lit(2)) == 0
    all_files.where(half).write.parquet(f"{tmp_path}/filing_files.parquet")
    table = f"{tmp_path}/stored"
    first = filing_plan.ingest_filings(spark, str(tmp_path), table=table).count()
    all_files.where(~half).write.mode("append").parquet(f"{tmp_path}/filing_files.parquet")
    both = filing_plan.ingest_filings(spark, str(tmp_path), table=table).count()
    assert 0 < first < both == filing_plan.ingest_filings(spark, sf001).count()
