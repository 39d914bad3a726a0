"""Where jobs keep what they write: lineage cuts and result-table folders.

Both live under the shared folder the cluster names in ``spark.checkpoint.dir``
(never a machine-local temporary folder), so a lost executor only costs the
tasks that ran on it. Result tables can be sent elsewhere with
``spark.shelfscope.output.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "spark.shelfscope.output.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; registers it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = _conf(spark, CHECKPOINT_KEY)
    if current is None:
        if not configured:
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder for lineage cuts")
        sc.setCheckpointDir(configured)
    return configured or os.path.dirname(sc.getCheckpointDir())


def output_root(spark: SparkSession) -> str:
    """Folder that holds written result tables."""
    explicit = _conf(spark, OUTPUT_DIR_KEY)
    if explicit:
        return explicit
    return os.path.join(checkpoint_root(spark), "shelfscope-tables")


def snapshot_dir(spark: SparkSession, source_folder: str) -> str:
    """Folder of all results of the snapshot in ``source_folder``, from its full path."""
    path = source_folder.rstrip("/")
    name = os.path.basename(path) or "snapshot"
    return os.path.join(output_root(spark), f"{name}-{hashlib.sha256(path.encode()).hexdigest()[:12]}")


# A location holds the tables of all runs that wrote to it, each run in a folder of its
# own, and a log of the complete ones. Logging a run replaces the earlier tables of the
# same names for all readers at once; a run that fails is never logged.

LOG = "runs"


def new_run(location: str) -> str:
    """A new folder for the tables of one run, so that earlier ones stay readable."""
    return os.path.join(location, uuid.uuid4().hex)


def publish(spark: SparkSession, location: str, tables: dict[str, str]) -> None:
    """Let readers find these tables (name and path), which must be complete."""
    done = spark.createDataFrame(list(tables.items()), "name string, path string").coalesce(1)
    done.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(os.path.join(location, LOG))


def latest_tables(spark: SparkSession, location: str) -> dict[str, str]:
    """The path of the latest complete table of each name that was written to ``location``."""
    log = spark.read.schema("name string, path string, finished_at timestamp").parquet(os.path.join(location, LOG))
    return {r.name: r.path for r in log.groupBy("name").agg(F.max_by("path", "finished_at").alias("path")).collect()}


def latest(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The latest complete table ``name`` at ``location``."""
    return spark.read.parquet(latest_tables(spark, location)[name])


def replace_tables(location: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables and let them replace the earlier ones of their names at ``location``
    once all are complete; returns them read back."""
    run = new_run(location)
    written = {name: write_table(df, os.path.join(run, name)) for name, df in tables.items()}
    publish(SparkSession.active(), location, {name: os.path.join(run, name) for name in tables})
    return written


#: The tables that ``stable`` wrote for the innermost running job with ``only_result``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the checkpoint folder and cut its lineage.

    The rows are written as Parquet in one job and read back, so later steps
    (and task retries after a lost executor) start from the files. Unlike
    ``DataFrame.checkpoint``, the input is computed only once.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "shelfscope-stages", uuid.uuid4().hex)
    job = _written.get()
    if job is not None:
        job.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Write a job's result, then delete the tables that ``stable`` wrote on the way.

    For jobs with a small result and large steps. Of a job that fails nothing stays.
    """
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        steps: list[str] = []
        inside = copy_context()
        inside.run(_written.set, steps)
        try:
            return stable(inside.run(job, *args, **kwargs))
        finally:
            _delete(SparkSession.active(), steps)

    return run


@contextmanager
def steps() -> Iterator[None]:
    """Delete the tables that ``stable`` writes inside the block once it ends."""
    written: list[str] = []
    outer = _written.set(written)
    try:
        yield
    finally:
        _written.reset(outer)
        _delete(SparkSession.active(), written)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stable`` wrote for the running job and that nothing reads any more."""
    job = _written.get() or []
    files = [file for df in tables for file in df.inputFiles()[:1]]
    done = [path for path in job if any(f"/{os.path.basename(path)}/" in file for file in files)]
    _delete(SparkSession.active(), done)


def _delete(spark: SparkSession, paths: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    # Spark drops the shuffle files of finished jobs once their plans are collected.
    jvm.System.gc()


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write the new table folder ``path`` and return it read back.

    Reading back makes every later step start from the written files, so a
    failure downstream never recomputes the upstream work.
    """
    df.write.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)
