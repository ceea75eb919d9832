"""Streaming queries as functions of ``(spark, tables_dir)``.

Each reads its table as a file stream (files are taken oldest first, as many whole ones at a time
as have ``BATCH_BYTES`` together) and runs the job until all available input is processed. It
then returns the output table as a batch DataFrame. Output and checkpoints go to a fresh
folder under the session's ``spark.checkpoint.dir``; restarting a job on the same folders
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.incremental import detection_store, read_type_stats
from tessera.sources.tables import read_table


#: Bytes of files that one micro-batch takes in; a larger file is a batch of its own.
BATCH_BYTES = 4 << 30


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir`` as a file stream."""
    schema = read_table(spark, tables_dir, name).schema
    # As a glob pattern, the path may be one file as well as a folder of part files.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(f"{tables_dir}/{{{name}}}.parquet")


def run_until_caught_up(queries) -> None:
    """Process everything available, then stop the queries (their progress stays checkpointed)."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
