"""Time-slice extracts straight from a relational database over JDBC.

The window predicate is passed as a pushed-down filter, and a numeric key with bounds
splits the read into parallel range queries (one per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, columns: list[str], where: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 4, fetch_size: int = 10_000, properties: dict | None = None) -> DataFrame:
    """Read ``columns`` of ``table``; ``where`` is applied at the source.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries in
    parallel; rows outside the bounds are still read by the first and last partitions.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                        .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    df = reader.load().select(*columns)
    return df.where(F.expr(where)) if where else df
