"""marketlake: Spark jobs that turn landed market data into keyed, query-ready tables.

Three tables are built from raw landings:

* ``stocks``  -- one fundamentals profile per symbol with its trailing-year daily bars
  (replace mode: the newest accepted record wins),
* ``news``    -- RSS feed items per requested symbol, de-duplicated by URL and tagged
  with ticker symbols (skip mode: the first stored row wins),
* ``filings`` -- each symbol's latest 10-K, 10-Q and 8-K reduced to clean text
  (skip mode, keyed by accession number).

Layout:

* ``sources``   -- readers of landed tables (JSON quotes, bars, RSS documents, filing trees)
* ``functions`` -- column expressions (text cleaning, tokens, XML helpers)
* ``operators`` -- ``DataFrame -> DataFrame`` steps of the jobs and the reports on them
* ``plans``     -- complete jobs and reports, each a function of ``(spark, base_dir)``
* ``streaming`` -- incremental versions of the jobs on Structured Streaming
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (Arrow UDFs, grouped-map functions) are
# shipped by value, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session"]
