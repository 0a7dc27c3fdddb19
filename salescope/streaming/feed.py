"""Streaming ingestion of raw export lines, delivery by delivery.

Both jobs keep a registry of the files already seen: one row per file name
with the ``received_at`` of its first delivery, written per micro-batch
under ``<state_dir>/registry/batch=<id>``. A line is kept only when it
belongs to its file's first delivery; lines of later deliveries are dropped
however late they arrive. Every output of batch ``N`` is written under
``batch=N`` as a new attempt, readers take one complete attempt per batch,
and the registry is read only for batches before ``N``, so a batch replayed
after a stop writes the same rows again without anything being applied
twice, lost, or deleted. The query checkpoint records which
input files each batch consumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.operators import feed as feed_ops
from salescope.sources.tables import FEED_COLUMNS
from salescope.streaming.sinks import read_batches, write_batch


def _registry_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    reg = read_batches(spark, f"{root}/registry", before=batch_id)
    return None if reg is None else reg.select("file_name", "first_received_at")


def first_delivery_lines(batch: DataFrame, registry: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Lines of ``batch`` that belong to their file's first delivery, and the
    registry rows of files first seen in this batch."""
    in_batch = batch.groupBy("file_name").agg(F.min("received_at").alias("_batch_first"))
    if registry is not None:
        known = in_batch.join(registry, "file_name", "left")
        first = F.coalesce(F.col("first_received_at"), F.col("_batch_first"))
        firsts = known.select("file_name", first.alias("_first"), F.col("first_received_at").isNull().alias("_new"))
    else:
        firsts = in_batch.select("file_name", F.col("_batch_first").alias("_first"), F.lit(True).alias("_new"))
    # A semi-join leaves the lines in the tasks that read them; an inner join may gather them all in one task.
    delivery = firsts.select("file_name", F.col("_first").alias("received_at"))
    kept = batch.join(delivery, ["file_name", "received_at"], "left_semi").select(*FEED_COLUMNS)
    new_files = firsts.where("_new").select("file_name", F.col("_first").alias("first_received_at"))
    return kept, new_files


def _start(stream: DataFrame, state_dir: str, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )



def dedup_batch_handler(state_dir: str) -> Callable[[DataFrame, int], None]:
    root = state_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select(*FEED_COLUMNS).persist()
        kept, new_files = first_delivery_lines(lines, _registry_before(spark, root, batch_id))
        write_batch(kept, f"{root}/lines", batch_id)
        write_batch(new_files, f"{root}/registry", batch_id)
        lines.unpersist()

    return handle


def run_feed_dedup(feed_stream: DataFrame, state_dir: str) -> DataFrame:
    """Drop re-delivered lines from a feed stream read in arrival order;
    returns every line of each file's first delivery, columns as stored."""
    _start(feed_stream, state_dir, dedup_batch_handler(state_dir)).awaitTermination()
    return _read_required(feed_stream.sparkSession, f"{state_dir.rstrip('/')}/lines").select(*FEED_COLUMNS)


def ingest_batch_handler(state_dir: str) -> Callable[[DataFrame, int], None]:
    root = state_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept, new_files = first_delivery_lines(batch.select(*FEED_COLUMNS), _registry_before(spark, root, batch_id))
        validated = feed_ops.validate_lines(kept).persist()
        write_batch(feed_ops.typed_rows(validated), f"{root}/typed", batch_id)
        write_batch(feed_ops.quarantine_rows(validated), f"{root}/quarantine", batch_id)
        write_batch(new_files, f"{root}/registry", batch_id)
        validated.unpersist()

    return handle


def run_incremental_ingest(feed_stream: DataFrame, state_dir: str) -> DataFrame:
    """Ingest all deliveries available now (resuming after earlier runs) and
    return the target table: one typed row per sale, the latest restatement."""
    _start(feed_stream, state_dir, ingest_batch_handler(state_dir)).awaitTermination()
    return read_ingested(feed_stream.sparkSession, state_dir)


def _read_required(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_batches(spark, folder)
    if rows is None:
        raise ValueError(f"no committed batches under {folder}")
    return rows.drop("batch")


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """The target table: one typed row per sale, the latest restatement."""
    return feed_ops.latest_restatement(_read_required(spark, f"{state_dir.rstrip('/')}/typed"))


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every rejected line of the processed deliveries, with its reason."""
    return _read_required(spark, f"{state_dir.rstrip('/')}/quarantine")
