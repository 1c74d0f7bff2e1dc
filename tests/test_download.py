"""Page downloads: retries, pauses between requests to a host, and resuming, with a made-up web."""

import os
import time

import pytest
from pyarrow import fs

from marketlake.plans import crawl
from marketlake.plans import news as news_plan
from marketlake.sources.download import download, own_log, read_log

from helpers import duck, spark_rows, sql_rows


def web(folder, answers, stop_at=None):
    """A fetcher that notes each request as a file and gives a URL's answers in turn."""
    def fetch(url):
        name = url.replace("/", "_")
        asked = sum(f.startswith(name + "@") for f in os.listdir(folder))
        if url == stop_at:
            os._exit(3)
        with open(f"{folder}/{name}@{asked}", "w") as f:
            f.write(repr(time.time()))
        answer = answers[url][min(asked, len(answers[url]) - 1)]
        if isinstance(answer, Exception):
            raise answer
        if answer == "slow":
            time.sleep(30)
        return answer

    return fetch


def times(folder, host):
    return sorted(float(open(f"{folder}/{f}").read()) for f in os.listdir(folder) if f.startswith(f"http:__{host}_"))


def test_retries_pauses_and_outcomes(spark, tmp_path):
    (tmp_path / "asked").mkdir()
    answers = {"http://a/1": [(200, "one")], "http://a/2": [(503, None), (200, "two")], "http://a/3": [(404, "gone")],
               "http://b/1": [ValueError("broken"), (429, None), (500, "x")], "http://b/2": [(200, None)], "http://c/1": ["slow", (200, "late")]}
    requests = spark.createDataFrame([(u,) for u in answers], "url string").repartition(4)
    got = download(requests, f"{tmp_path}/log", web(tmp_path / "asked", answers), pause=0.3, wait=0.2, timeout=1.5)
    assert sorted(map(tuple, got.collect())) == [
        ("http://a/1", "a", 1, 200, "one"), ("http://a/2", "a", 2, 200, "two"), ("http://a/3", "a", 1, 404, None),
        ("http://b/1", "b", 3, 500, None), ("http://b/2", "b", 1, 200, None), ("http://c/1", "c", 2, 200, "late")]
    for host in "ab":
        asked = times(tmp_path / "asked", host)
        assert all(later - earlier >= 0.3 for earlier, later in zip(asked, asked[1:]))
    log = {(r.url, r.attempt): r.error for r in read_log(spark, f"{tmp_path}/log").collect()}
    assert len(log) == 10 and log["http://b/1", 1] == "ValueError: broken" and "1.5 seconds" in log["http://c/1", 1]


def test_a_stopped_download_resumes(spark, tmp_path):
    (tmp_path / "asked").mkdir()
    answers = {f"http://a/{i}": [(200, str(i))] for i in range(8)}
    requests = spark.createDataFrame([(u,) for u in answers], "url string").coalesce(1)
    with pytest.raises(Exception):
        download(requests, f"{tmp_path}/log", web(tmp_path / "asked", answers, stop_at="http://a/5"), pause=0.01)
    done = read_log(spark, f"{tmp_path}/log").count()
    assert 0 < done < 8
    got = download(requests, f"{tmp_path}/log", web(tmp_path / "asked", answers), pause=0.01)
    assert got.count() == 8 and len(os.listdir(tmp_path / "asked")) == 8


def test_the_log_has_few_files_for_many_pages(spark, tmp_path):
    requests = spark.range(600).selectExpr("concat('http://a/', id) url", "array(struct(if(id % 2 = 0, 503, 200) status, 'x' html), struct(200 status, 'y' html)) answers")
    got = download(requests, f"{tmp_path}/log")
    assert got.groupBy("attempts", "html").count().count() == 2 and got.count() == 600
    assert read_log(spark, f"{tmp_path}/log").count() == 900
    assert len(os.listdir(tmp_path / "log")) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_repeated_task_knows_what_was_asked(tmp_path):
    system = fs.LocalFileSystem()
    assert own_log(system, f"{tmp_path}/a-1") == (f"{tmp_path}/a-1-0.json", set())
    # A made-up log whose last line was cut off by a stop.
    (tmp_path / "a-1-0.json").write_text('{"url": "http://a/1", "attempt": 2}\n{"url": "http://a/2", "att')
    assert own_log(system, f"{tmp_path}/a-1") == (f"{tmp_path}/a-1-1.json", {("http://a/1", 2)})


OUTCOMES = """
WITH pages AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, status NULLS FIRST, html NULLS FIRST) AS n
               FROM (SELECT DISTINCT * FROM article_pages)),
tries AS (SELECT u.url, n.n, p.status, p.html, p.status IS NULL OR p.status = 429 OR p.status BETWEEN 500 AND 599 AS again
          FROM urls u CROSS JOIN (SELECT unnest([1, 2, 3]) AS n) n LEFT JOIN pages p ON p.url = u.url AND p.n = n.n),
ended AS (SELECT url, coalesce(min(n) FILTER (WHERE NOT again), 3) AS attempts FROM tries GROUP BY url)
SELECT e.url, e.attempts, t.status, CASE WHEN t.status = 200 THEN t.html END AS html FROM ended e JOIN tries t ON t.url = e.url AND t.n = e.attempts
"""


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_landed_downloads_answer_in_turn(spark, request, workdir, which):
    base = request.getfixturevalue(which)
    got = crawl.download_pages(spark, base, work=workdir)
    con = duck(base)
    con.execute("CREATE TABLE urls (url VARCHAR)")
    con.executemany("INSERT INTO urls VALUES (?)", [[r.url] for r in got.collect()])
    cols = ["url", "attempts", "status", "html"]
    assert spark_rows(got, cols) == sql_rows(con, OUTCOMES, cols) and got.count() > 0
    lacking = {r.url for r in news_plan.ingest_news(spark, base).where("content is null and url rlike '^https?://'").collect()}
    assert lacking <= {r.url for r in got.collect()}
    filled = news_plan.ingest_news(spark, base, pages=spark.read.parquet(f"{workdir}/article_pages.parquet"))
    assert filled.where("content is not null").count() > 0
