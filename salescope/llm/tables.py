"""Reading the text tables, and running one function over their Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema written as ``name type, ...``."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], Iterator[dict]]], schema: str
) -> DataFrame:
    """Run a batch function on every Arrow batch of ``df``.

    ``make`` is called once in each task and returns the function, so models
    are set up once a task. The function yields dicts of columns (arrays or
    lists) named as in ``schema``.
    """
    fields = arrow_schema(schema)

    def run(batches):
        each = make()
        for batch in batches:
            for columns in each(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in fields], schema=fields
                )

    return df.mapInArrow(run, schema)
