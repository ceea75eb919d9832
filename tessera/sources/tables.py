"""Readers for the raw inputs: landed JSON Lines files and Parquet tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the folder ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (a file, folder or glob) as ``source_file, line``.

    Lines are split on LF, CR or CR LF; blank and malformed lines are kept so that reports can
    count them and the parser can quarantine them.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))
