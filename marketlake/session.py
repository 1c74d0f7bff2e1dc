"""Session settings and the shared work folder used for written tables and checkpoints."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session (dates are taken from UTC instants), adaptive
# execution (runtime broadcast of small join sides, skew-join splitting, partition
# coalescing) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A payload with a repeated key keeps the last value instead of failing the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Default load time written into ``fetched_at`` when a caller passes none.  A fixed
# value keeps reruns and retried tasks repeatable.
DEFAULT_RUN_TS = _dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def build_session(master: str | None = None, app_name: str = "marketlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and cut lineage.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without either gets a fresh temporary folder; on a cluster the
    setting is required, as a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="marketlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in the form it takes."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh work folder that is removed, with all that was written to it, when the block ends."""
    path = fresh_work_dir(spark, name)
    try:
        yield path
    finally:
        fs, folder = file_system(spark, path)
        fs.delete(folder, True)


def materialize(df, name: str):
    """Write ``df`` once to a fresh folder below the checkpoint root and read it back.

    Used where one expensive intermediate result feeds several branches of a plan:
    it is computed once, its lineage is cut, and a lost executor re-reads files
    instead of recomputing the whole chain.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
