"""Command line: run the jobs over a landing folder.

    python -m marketlake ingest --landing /data/landing --sources stocks,news,filings --out /shared/tables
    python -m marketlake crawl AAPL MSFT --landing /data/landing --out /shared/crawl
    python -m marketlake crawl --config tickers.yaml --landing /data/landing
    python -m marketlake filings --config tickers.yaml --folder /data/downloads --out /shared/filings
    python -m marketlake incremental news --landing /data/landing --folder /data/landing/feed_payloads --out /shared/news-stream
    python -m marketlake report daily_returns --landing /data/landing --out /shared/reports/daily_returns

``ingest`` prints the per-source totals, ``crawl`` what each given symbol added; ``report`` writes the named report as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from marketlake.session import build_session


def _report_functions():
    """Functions of the plan modules that need a session and a landing folder alone and return rows."""
    from marketlake.plans import crawl, filings, landing, news, runs, stocks

    found = {}
    for mod in (filings, stocks, news, landing, runs, crawl):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if fn.__module__ == mod.__name__ and needed == ["spark", "base"] and fn.__annotations__.get("return") == "DataFrame":
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlake")
    sub = parser.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="run the chosen jobs into fresh tables")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--sources", default="stocks,news,filings")
    ing.add_argument("--runs", default=None, help="comma-separated run ids (default: all)")
    ing.add_argument("--out", default=None, help="folder for the tables (default: below spark.checkpoint.dir)")
    ing.add_argument("--run-ts", default=None, help="load time stored in fetched_at (ISO, UTC)")

    crw = sub.add_parser("crawl", help="run the chosen jobs for the given symbols")
    crw.add_argument("tickers", nargs="*")
    crw.add_argument("--config", default=None, help="YAML file that lists more symbols under 'tickers'")
    crw.add_argument("--landing", required=True)
    crw.add_argument("--sources", default="stocks,news,filings")
    crw.add_argument("--out", default=None, help="new folder for the tables (default: below spark.checkpoint.dir)")

    fil = sub.add_parser("filings", help="store the filings of a download folder")
    fil.add_argument("--config", required=True, help="YAML file that lists symbols under 'tickers'")
    fil.add_argument("--folder", required=True, help="download folder, which holds sec-edgar-filings")
    fil.add_argument("--out", default=None, help="folder of the table (default: below spark.checkpoint.dir)")

    inc = sub.add_parser("incremental", help="process newly landed files of one source")
    inc.add_argument("source", choices=["stocks", "news", "filings", "bars"])
    inc.add_argument("--landing", required=True)
    inc.add_argument("--folder", default=None, help="landing folder of the streamed table")
    inc.add_argument("--out", required=True, help="work folder: table and checkpoint")
    inc.add_argument("--max-files", type=int, default=None)

    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name")
    rep.add_argument("--landing", required=True)
    rep.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "ingest":
        from marketlake.plans.runs import ingest_all_sources

        run_ts = dt.datetime.fromisoformat(args.run_ts).replace(tzinfo=dt.timezone.utc) if args.run_ts else None
        run_ids = [int(x) for x in args.runs.split(",")] if args.runs else None
        ingest_all_sources(spark, args.landing, run_ids=run_ids, sources=args.sources.split(","),
                           run_ts=run_ts, root=args.out).show(truncate=False)
    elif args.command == "crawl":
        from marketlake.plans.crawl import crawl_tickers
        from marketlake.sources.folder import configured_tickers

        tickers = args.tickers + (configured_tickers(args.config) if args.config else [])
        crawl_tickers(spark, args.landing, tickers, sources=args.sources.split(","), work=args.out).orderBy(
            "position", "source").show(3 * len(tickers), truncate=False)
    elif args.command == "filings":
        from marketlake.plans.filings import ingest_from_disk

        print(f"filings: {ingest_from_disk(spark, args.config, args.folder, table=args.out).count()} rows stored")
    elif args.command == "incremental":
        from marketlake.streaming import incremental

        fn = {"stocks": incremental.incremental_stocks, "news": incremental.incremental_news,
              "filings": incremental.incremental_filings, "bars": incremental.incremental_bars}[args.source]
        key = {"stocks": "quotes_path", "news": "payloads_path", "filings": "files_path", "bars": "bars_path"}[args.source]
        table = fn(spark, args.landing, **{key: args.folder}, work=args.out, max_files=args.max_files)
        print(f"{args.source}: {table.count()} rows stored")
    else:
        reports = _report_functions()
        if args.name not in reports:
            parser.error(f"unknown report {args.name}")
        reports[args.name](spark, args.landing).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
