"""CSV files in and out.

Every file is read by its own header, so files whose columns stand in another
order can lie in one folder. All fields are read as text, exactly as written;
what stands for a missing value becomes null, and the type of each column then
follows from its content.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.sources.outputs import exists, replace
from salescope.sources.tables import SALES_COLUMNS

# Text read as missing in CSV exports.
CSV_NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "None")

SALES_TYPES = {
    "transaction_id": T.LongType(),
    "customer_id": T.StringType(),
    "transaction_date": T.TimestampNTZType(),
    "amount": T.DoubleType(),
    "category": T.StringType(),
    "product_id": T.LongType(),
    "quantity": T.IntegerType(),
}

#: Types that a column may turn out to have, the narrowest first.
INFERRED_TYPES = ("bigint", "double", "timestamp_ntz")

#: Headers are read by the driver, so many at a time, since a remote store takes a while to open a file.
FILES_OPENED_AT_ONCE = 16

# Quoted quotes are doubled; line breaks and outer spaces belong to the text.
_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def first_existing(spark: SparkSession, candidates: Sequence[str]) -> str:
    """The first of the paths at which there is something."""
    for path in candidates:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"none of these paths exists: {', '.join(candidates) or '(no paths given)'}")


def _first_line(spark: SparkSession, file: str) -> bytes | None:
    """The first line of a text file, plain or compressed; None if the file is empty.

    Hadoop's line reader, which Spark's text source uses too, stops after the line.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hosts = spark.sparkContext._gateway.new_array(jvm.java.lang.String, 0)
    beginning = jvm.org.apache.hadoop.mapred.FileSplit(jvm.org.apache.hadoop.fs.Path(file), 0, 1, hosts)
    reader = jvm.org.apache.hadoop.mapred.LineRecordReader(conf, beginning)
    try:
        line = jvm.org.apache.hadoop.io.Text()
        return bytes(line.copyBytes()) if reader.next(reader.createKey(), line) else None
    finally:
        reader.close()


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, grouped by their first line. Nothing else of them is read."""
    files = sorted(unquote(f) for f in spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(FILES_OPENED_AT_ONCE) as pool:
        headers = list(pool.map(partial(_first_line, spark), files))
    groups: dict[bytes, list[str]] = {}
    for header, file in zip(headers, files, strict=True):
        if header is not None:
            groups.setdefault(header, []).append(file)
    return [groups[header] for header in sorted(groups)]


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None, **options: str) -> DataFrame:
    """All files under ``path`` as text columns, each file by its own header.

    ``columns`` selects some by name; otherwise all files must have the same
    columns, in any order. Malformed rows fail the read. ``options`` are options
    of Spark's CSV reader, such as ``sep`` or ``encoding``.
    """
    parts = []
    for files in _files_by_header(spark, path):
        part = spark.read.options(**_FORMAT, multiLine="true", mode="FAILFAST", inferSchema="false").options(**options).csv(files)
        missing = [c for c in columns or parts[0].columns if c not in part.columns] if columns or parts else []
        if missing:
            raise ValueError(f"no column {', '.join(missing)} in {files[0]}")
        parts.append(part.select(*columns) if columns else part)
    if not parts:
        raise ValueError(f"no CSV file with a header under {path}")
    return reduce(DataFrame.unionByName, parts)


def missing_as_null(c: str) -> Column:
    return F.when(~F.col(c).isin(*CSV_NULL_TOKENS), F.col(c))


def infer_types(text: DataFrame, text_columns: Sequence[str] = ()) -> DataFrame:
    """Give every text column the first of ``INFERRED_TYPES`` that all its values have; other columns stay text.

    All columns are judged in one pass over the rows. ``text_columns`` stay text
    whatever they hold, such as ids with leading zeros.
    """
    open_columns = [c for c in text.columns if c not in text_columns]
    fits = [
        F.coalesce(F.bool_and(F.col(c).isNull() | F.col(c).try_cast(kind).isNotNull()), F.lit(False)).alias(f"{i} {kind}")
        for i, c in enumerate(open_columns)
        for kind in INFERRED_TYPES
    ]
    found = text.agg(*fits).first().asDict() if fits else {}
    types = {c: next((k for k in INFERRED_TYPES if found[f"{i} {k}"]), "string") for i, c in enumerate(open_columns)}
    return text.select(*[F.col(c).cast(types.get(c, "string")).alias(c) for c in text.columns])


def _parsed_date(c: str, date_format: str | None) -> Column:
    """A date or time; text that is none fails the job and is named in the error."""
    value = F.try_to_timestamp(F.col(c), F.lit(date_format)).cast("timestamp_ntz") if date_format else F.col(c).try_cast("timestamp_ntz")
    problem = F.raise_error(F.concat(F.lit(f"column {c} has a value that is no date: "), F.col(c))).cast("timestamp_ntz")
    return F.when(F.col(c).isNull() | value.isNotNull(), value).otherwise(problem)


def read_sales_csv(spark: SparkSession, path: str | Sequence[str], date_format: str | None = None, **options: str) -> DataFrame:
    """Sales lines from CSV files, typed like the Parquet table.

    ``path`` is a file or folder, or several of which the first that exists is
    read. ``date_format`` is a Spark datetime pattern; by default ISO dates and
    times are read. Text comes back exactly as written. A date that cannot be
    read, a missing column or numbers that are none fail with an error that names
    them.
    """
    place = first_existing(spark, [path] if isinstance(path, str) else path)
    text = read_csv_text(spark, place, SALES_COLUMNS, **options)
    text = text.select(*[missing_as_null(c).alias(c) for c in SALES_COLUMNS])
    as_text = [c for c, kind in SALES_TYPES.items() if isinstance(kind, T.StringType)]
    typed = infer_types(text, [*as_text, "transaction_date"])
    numbers = ("transaction_id", "amount", "product_id", "quantity")
    wrong = [c for c in numbers if not isinstance(typed.schema[c].dataType, T.NumericType)]
    if wrong:
        raise ValueError(f"column {', '.join(wrong)} of {place} holds values that are no numbers")
    return typed.select(
        *[
            (_parsed_date(c, date_format) if c == "transaction_date" else F.col(c).cast(SALES_TYPES[c])).alias(c)
            for c in SALES_COLUMNS
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files under ``path``, in place of an earlier export.

    All fields are quoted, so any text reads back exactly; null is an empty field.
    """
    replace(df.sparkSession, path, df.write.options(**_FORMAT, quoteAll="true").csv)
