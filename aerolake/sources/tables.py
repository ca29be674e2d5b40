"""Reading the named Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.runtime import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Silver reports: one row per aircraft element of one snapshot."""
    return read_table(spark, root, "observations")


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Bronze: landed snapshot files with their bytes."""
    return read_table(spark, root, "snapshot_files")


def registry_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_lines")


def fuel_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fuel_docs")


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")


def served_positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "served_positions")


def served_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "served_aircraft")


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookup_requests")


def archive_files(spark: SparkSession, root: str) -> DataFrame:
    """What the archive's server answers for a snapshot URL."""
    return read_table(spark, root, "archive_files")
