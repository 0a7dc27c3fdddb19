"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "salescope", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no web UI, UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder; on a cluster the setting is
    required, since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="salescope-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """Stable output folder of a named job under the shared root; a rerun
    of the job replaces what an earlier run wrote there."""
    return f"{shared_root(spark)}/salescope/{name}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path``, in place of what an earlier run
    wrote there, and return it; later steps read it instead of recomputing
    (see ``sources.outputs``)."""
    from salescope.sources.outputs import replace_table

    return replace_table(df, path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a fresh table under the shared folder and
    return the table. Cuts the lineage (a lost executor does not recompute
    the inputs) and lets several later steps read one result. Cheaper than
    ``DataFrame.checkpoint``, which computes an unpersisted plan twice."""
    path = f"{shared_root(df.sparkSession)}/salescope/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def run_together(jobs: Iterable[Callable[[], DataFrame]], at_once: int = 4) -> list[DataFrame]:
    """Run independent jobs a few at a time, so that one uses the cores that the
    last tasks of another leave idle; returns their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        return [done.result() for done in [pool.submit(job) for job in jobs]]


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows evenly over all shuffle partitions before CPU-heavy
    per-row work (parsing, validation)."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
