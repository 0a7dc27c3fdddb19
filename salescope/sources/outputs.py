"""Output folders that a rerun replaces, and tables that are updated part by part.

A result is first written to a folder of its own. Only when it is complete does
it take its place, by renaming, so a job that dies leaves the earlier result as
it was. What stood there before is set aside under ``_replaced``, which readers
ignore, and never removed: how long to keep it is up to whoever runs the store.
As with any overwritten table, DataFrames made before must be read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partition column of tables that are updated part by part, and the most parts of such a table.
PART = "part"
MOST_PARTS = 10_000

#: Compression of written tables; a third smaller than Spark's default on sales lines.
CODEC = "zstd"


def _open(spark: SparkSession, path: str):
    """The Hadoop file system of a path, which works on any shared store, and the path."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _open(spark, path)
    return fs.exists(place)


def list_folders(spark: SparkSession, folder: str, prefix: str) -> list[tuple[str, bool]]:
    """Sub-folders of ``folder`` named ``<prefix>...`` with whether each holds
    a ``_SUCCESS`` commit marker; empty when ``folder`` does not exist."""
    fs, root = _open(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append((name, exists(spark, f"{folder.rstrip('/')}/{name}/_SUCCESS")))
    return out


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, place = _open(spark, source)
    _, to = _open(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(place, to):
        raise OSError(f"cannot move {source} to {target}")


def _take_place(spark: SparkSession, new: str, path: str) -> None:
    """Set aside what stands at ``path`` and move ``new`` there."""
    parent, name = path.rsplit("/", 1)
    if exists(spark, path):
        _move(spark, path, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}")
    _move(spark, new, path)


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder, which then takes the place of ``path``."""
    path = path.rstrip("/")
    parent, name = path.rsplit("/", 1)
    new = f"{parent}/_new/{name}-{uuid.uuid4().hex}"
    write(new)
    _take_place(spark, new, path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path`` in place of an earlier one, and return it as read back."""
    replace(df.sparkSession, path, lambda folder: df.write.parquet(folder, compression=CODEC))
    return df.sparkSession.read.parquet(path)


def part_of(key: str, keys_per_part: int) -> Column:
    """The part of a whole-number key. Nearby keys share a part, so a batch of new or recent keys touches few."""
    return F.expr(f"cast(pmod(`{key}` div {keys_per_part}, {MOST_PARTS}) AS int)")


def write_parts(df: DataFrame, folder: str) -> None:
    """Write one sub-folder per value of ``part``. The rows must be dealt by ranges
    of the key, so that each task holds few parts."""
    df.write.partitionBy(PART).parquet(folder, compression=CODEC)


def replace_parts(df: DataFrame, table: str) -> None:
    """Replace the parts that ``df`` has rows of; the files of all others stay as they are."""
    write_parts(df, f"{table}/_merge-{uuid.uuid4().hex}")
    finish_parts(df.sparkSession, table)


def finish_parts(spark: SparkSession, table: str) -> None:
    """Move complete new parts to their place, also those that a stopped job had written but not moved."""
    for merge, complete in list_folders(spark, table, "_merge-"):
        if complete:
            for name, _ in list_folders(spark, f"{table}/{merge}", f"{PART}="):
                _take_place(spark, f"{table}/{merge}/{name}", f"{table}/{name}")
            _move(spark, f"{table}/{merge}", f"{table}/_replaced/{merge}")
