"""Download pages politely: one task serves a host, failures are tried again, and a stopped run resumes.

Every attempt is a line in the log folder, written as soon as it has ended, so neither a stopped run
nor a repeated task asks for it again.  Each task has a log file of its own, so the log has few files
however many pages are asked for.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import json
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.text import host_of
from marketlake.sources.folder import open_folder

# Answers a URL with the status and the page.
PageFetcher = Callable[[str], tuple[int | None, str | None]]
LOG = "url string, attempt int, fetched_at timestamp, status int, html string, error string"
TIMEOUT = 10.0


def http_page(url: str) -> tuple[int, str]:
    """Status and body of a page, over HTTP(S)."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers={"User-Agent": "Mozilla/5.0"}), timeout=TIMEOUT) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, None


def answer_in_time(fetcher: PageFetcher, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """Status, page and error of one request; no status if it failed or took too long."""
    found = []

    def ask() -> None:
        try:
            found.append((*fetcher(url), None))
        except Exception as exc:
            found.append((None, None, f"{type(exc).__name__}: {exc}"))

    asking = threading.Thread(target=ask, daemon=True)
    asking.start()
    asking.join(timeout)
    return found[0] if found else (None, None, f"no answer in {timeout:g} seconds")


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """All attempts made so far; empty before the first one."""
    system, path = open_folder(log)
    if not [f for f in system.get_file_info(fs.FileSelector(path, allow_not_found=True))]:
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).json(log, mode="DROPMALFORMED")  # a stop can cut a line off


def own_log(system: fs.FileSystem, start: str) -> tuple[str, set[tuple[str, int]]]:
    """A new log file whose path begins with ``start``, and the attempts in those that are there already."""
    made = set()
    for number in itertools.count():
        name = f"{start}-{number}.json"
        if system.get_file_info(name).type == fs.FileType.NotFound:
            return name, made
        with io.BufferedReader(system.open_input_file(name)) as lines:
            for line in lines:
                if line.endswith(b"\n"):
                    attempt = json.loads(line)
                    made.add((attempt["url"], attempt["attempt"]))


def may_retry(status: Column) -> Column:
    """Time-outs, too many requests and server errors may pass."""
    return status.isNull() | (status == 429) | status.between(500, 599)


def _ask_once(pending: DataFrame, log: str, fetcher: PageFetcher | None, pause: float, timeout: float) -> None:
    """Make the next attempt of each request (url, host, attempt, asked_at, and answers without a fetcher)."""
    name = uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(log)
        system.create_dir(folder)
        path, made = own_log(system, f"{folder}/{name}-{TaskContext.get().partitionId()}")
        asked, lines = {}, None
        for batch in batches:
            for row in batch.to_pylist():
                url, attempt, host = row["url"], row["attempt"], row["host"]
                if (url, attempt) in made:
                    continue
                last = asked.get(host, row["asked_at"].timestamp() if row["asked_at"] else 0.0)
                time.sleep(max(0.0, min(pause, last + pause - time.time())))
                if fetcher:
                    status, html, error = answer_in_time(fetcher, url, timeout)
                else:
                    status, html = ([*row["answers"]][attempt - 1].values() if attempt <= len(row["answers"]) else (None, None))
                    error = None
                asked[host] = time.time()
                at = dt.datetime.now(dt.timezone.utc).isoformat()
                line = {"url": url, "attempt": attempt, "fetched_at": at, "status": status, "html": html, "error": error}
                lines = lines or system.open_output_stream(path)
                lines.write(json.dumps(line).encode() + b"\n")
                lines.flush()
        if lines:
            lines.close()
        yield pa.RecordBatch.from_pydict({"done": [1]})

    # With a pause a host's requests are one task's, taking turns with those of other hosts.
    turn = F.row_number().over(Window.partitionBy("host").orderBy("url"))
    dealt = pending.withColumn("turn", turn).repartition("host").sortWithinPartitions("turn", "host") if pause else pending.repartition("url")
    dealt.mapInArrow(run, "done long").count()


def download(requests: DataFrame, log: str, fetcher: PageFetcher | None = None, attempts: int = 3, pause: float = 0.0,
             wait: float = 1.0, timeout: float = TIMEOUT) -> DataFrame:
    """Ask for each URL until it is answered or ``attempts`` were made; returns one row for each.

    At least ``pause`` seconds lie between two requests to a host.  Before the second attempt there
    are ``wait`` seconds, and before each further one twice as many as before.  Without a fetcher,
    the column ``answers`` holds what each attempt of a URL gets (status, html), and there is no waiting.
    ``log`` may hold the attempts of an earlier run, which count.
    """
    spark = requests.sparkSession
    requests = requests.withColumn("host", host_of(F.col("url")))
    for number in range(attempts):
        made = read_log(spark, log)
        hosts = made.groupBy(host_of(F.col("url")).alias("host")).agg(F.max("fetched_at").alias("asked_at"))
        last = made.groupBy("url").agg(F.max("attempt").alias("made"), F.max_by("status", "attempt").alias("status"))
        pending = requests.join(last, "url", "left").where(F.col("made").isNull() | ((F.col("made") < attempts) & may_retry(F.col("status"))))
        pending = pending.withColumn("attempt", F.coalesce("made", F.lit(0)) + 1).drop("made", "status").join(hosts, "host", "left")
        if pending.isEmpty():
            break
        if number and fetcher:
            time.sleep(wait * 2 ** (number - 1))
        _ask_once(pending, log, fetcher, pause, timeout)
    last = read_log(spark, log).groupBy("url").agg(F.max("attempt").alias("attempts"), F.max_by(F.struct("status", "html"), "attempt").alias("last"))
    return requests.join(last, "url").select(
        "url", "host", "attempts", "last.status", F.when(F.col("last.status") == 200, F.col("last.html")).alias("html"))
