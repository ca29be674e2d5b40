"""Sorted CSV exports with a header, read back with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv_table(df: DataFrame, path: str, order_by: list, partition_by: str | None = None) -> None:
    """Replace the export at ``path`` whole with ``df`` sorted by ``order_by``.

    A global sort range-partitions the rows, so part files are written in parallel
    and concatenate, in name order, to the sorted table. NULL is written as an empty
    field and read back as NULL; leading and trailing spaces are kept. With
    ``partition_by``, each of its values has a folder whose files are sorted so.
    """
    folders = [partition_by] if partition_by else []
    (
        df.orderBy(*folders, *order_by)
        .write.mode("overwrite")
        .partitionBy(*folders)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
