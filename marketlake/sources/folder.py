"""A ticker list from a configuration file, and downloaded filings from a folder tree.

The tree is ``<folder>/sec-edgar-filings/<TICKER>/<form>/<accession>/<file>``.  Tasks list and read
it through pyarrow's file systems, as Spark's own file readers leave out names that start with
``.`` or ``_``.  The folder may be a path or an address such as ``hdfs://``, and must be visible to all
executors.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

TREE = "sec-edgar-filings"
# Folders listed by one task.
FOLDERS_A_TASK = 100


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


def configured_tickers(path: str) -> list[str]:
    """The symbols under ``tickers`` of a YAML file, in order; none if the key is missing or empty."""
    system, path = open_folder(path)
    with system.open_input_stream(path) as stream:
        text = stream.read().decode()
    try:
        import yaml
    except ImportError:  # JSON is YAML too
        config = json.loads(text)
    else:
        config = yaml.load(text, yaml.BaseLoader)  # all values are text, so that ON and NO stay symbols
    found = config.get("tickers") if isinstance(config, dict) else None
    return [str(t) for t in found] if isinstance(found, list) else []


def list_filings(folders: DataFrame, folder: str) -> DataFrame:
    """Path below ``folder`` and length of every file in the accession folders of ``folders`` (ticker, filing_type).

    A symbol or form without a folder has no files.  Files at other depths are left out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for ticker, form in zip(batch["ticker"].to_pylist(), batch["filing_type"].to_pylist(), strict=True):
                if not {ticker, form} & {"", ".", ".."} and "/" not in ticker + form:
                    top = f"{root}/{TREE}/{ticker}/{form}"
                    files = [f for f in system.get_file_info(fs.FileSelector(top, allow_not_found=True, recursive=True))
                             if f.is_file and f.path[len(top):].count("/") == 2]
                    yield pa.RecordBatch.from_pydict({"path": pa.array([f.path[len(root) + 1:] for f in files], pa.string()),
                                                      "length": pa.array([f.size for f in files], pa.int64())})

    tasks = 1 + folders.count() // FOLDERS_A_TASK
    return folders.select("ticker", "filing_type").repartition(tasks).mapInArrow(run, "path string, length long")


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """``files`` (path) with their ``content``; each file is read when its row is passed on."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for at, path in enumerate(batch["path"].to_pylist()):
                with system.open_input_stream(f"{root}/{path}") as stream:
                    yield pa.RecordBatch.from_arrays([*batch.slice(at, 1).columns, pa.array([stream.read()], pa.binary())], [*batch.schema.names, "content"])

    return files.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in [*files.dtypes, ("content", "binary")]))
