"""An idempotent keyed-update sink for streaming aggregations.

Each micro-batch's changed rows (update output mode) are written under
``<sink>/batch=<id>/attempt=<unique>``; Spark marks an attempt complete with
``_SUCCESS``. A batch replayed after a stop writes a new attempt with the
same rows, and readers take exactly one complete attempt per batch, so
nothing counts twice and no earlier file is ever deleted. The current table
is the latest row per key across batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.sources.outputs import list_folders


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the state's rows costs one more look-up for every row written.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None = None, rocksdb: bool = True) -> Iterator[None]:
    """Session settings a stateful query takes when it first starts: the
    number of state partitions (recorded in the checkpoint; restarts keep
    it) and the RocksDB state store, which keeps large state off the JVM
    heap and does not count its rows. The session's own values are restored once the query is started."""
    wanted = {}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    if rocksdb and not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        wanted[COUNT_STATE_ROWS] = "false"
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of that batch."""
    df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex}")


def committed_batch_paths(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """One complete attempt per batch (the greatest name), batches < ``before``."""
    root = folder.rstrip("/")
    paths = []
    for name, _ in list_folders(spark, root, "batch="):
        batch_id = int(name.split("=", 1)[1])
        if before is not None and batch_id >= before:
            continue
        done = sorted(a for a, ok in list_folders(spark, f"{root}/{name}", "attempt=") if ok)
        if done:
            paths.append(f"{root}/{name}/{done[-1]}")
    return paths


def read_batches(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """All committed batch outputs with their ``batch`` id, or None."""
    paths = committed_batch_paths(spark, folder, before)
    if not paths:
        return None
    return spark.read.option("basePath", folder.rstrip("/")).parquet(*paths).drop("attempt")


def batch_writer(sink_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_dir, batch_id)

    return write


def start_update_query(
    aggregated: DataFrame,
    state_dir: str,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run ``aggregated`` (a streaming aggregation) in update mode over all
    input available now, writing to ``<state_dir>/sink`` with its checkpoint
    in ``<state_dir>/checkpoint``."""
    root = state_dir.rstrip("/")
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{root}/sink"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    with stream_settings(aggregated.sparkSession, state_partitions):
        return writer.start()


def read_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """All rows of the sink: a key has one for every batch that changed it."""
    rows = read_batches(spark, f"{state_dir.rstrip('/')}/sink")
    if rows is None:
        raise ValueError(f"no committed batches under {state_dir}")
    return rows


def read_latest(
    spark: SparkSession, state_dir: str, keys: Sequence[str], changes: DataFrame | None = None
) -> DataFrame:
    """Latest row per key across the sink's batches (highest batch id wins).
    ``changes`` are the sink's rows, if the caller has read them already."""
    rows = read_changes(spark, state_dir) if changes is None else changes
    keys = list(keys)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *value_cols)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in value_cols])
