"""Staged batches as files: Avro with a declared or embedded schema, and headerless CSV.

A staged batch is a folder that each run replaces whole, so a failed run can simply be
repeated. Avro goes through the built-in Avro file format class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


# Fields keep their spaces, quotes and line breaks, times their microseconds; null is written as nothing, empty text as "".
CSV_OPTIONS = {"header": "false", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "lineSep": "\n", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# What the reader puts where a field holds nothing, to tell it from empty text in quotes.
NO_VALUE = "\0no value\0"


def _replace(df: DataFrame, by: str | None):
    """A writer that replaces a batch: the whole folder, or with ``by`` only the sub-folders of the values that ``df`` holds."""
    if by is None:
        return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by)


def stage_avro(df: DataFrame, path: str, by: str | None = None) -> None:
    """Replace the batch at ``path`` with ``df`` as Avro files, or with ``by`` one batch per value of that column."""
    _replace(df, by).format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A staged Avro batch, with the schema stored in its files or a declared one.

    Columns of a declared schema that older files lack are null.
    """
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stage_csv(df: DataFrame, path: str, by: str | None = None) -> None:
    """Replace the batch at ``path`` with headerless comma-separated rows, or with ``by`` one batch per value."""
    _replace(df, by).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, unreadable: str | None = None) -> DataFrame:
    """A headerless CSV batch, columns named and typed by position from ``schema``.

    With ``unreadable``, a record that has another number of fields or a value that does not fit its type is
    returned as written in the column of that name, which the schema holds as text. A field may span several
    lines, so a file is read by one task.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, nullValue=NO_VALUE, multiLine="true", mode="PERMISSIVE")
    if unreadable is not None:
        reader = reader.option("columnNameOfCorruptRecord", unreadable)
    return reader.csv(path)
