"""Reading tables by folder path or catalog name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def is_path(location: str) -> bool:
    """A location with a slash or a scheme is a folder; anything else a catalog name."""
    return "/" in location or ":" in location


def table_path(tables_dir: str, name: str) -> str:
    """Folder of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet folder or a catalog table."""
    if is_path(location):
        return spark.read.parquet(location)
    return spark.table(location)


def table_scan(spark: SparkSession, location: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the named columns of a table, in the order given.

    Only those columns reach the Parquet reader, so the scan reads nothing else.
    """
    df = read_table(spark, location)
    return df if columns is None else df.select(*columns)
