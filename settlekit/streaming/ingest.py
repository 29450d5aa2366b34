"""Incremental ingest: each landed file of a feed is normalized exactly once, across restarts.

Landing records (one row per file arrival, as in the inbox landing log) arrive as new parquet
files in a folder. A Structured Streaming file source reads them; each micro-batch

1. keeps the feed's landings and, per file name, its earliest landing (ties: smaller id);
2. drops names already ingested, read from the output table itself, so a restart, or a
   retried batch, never ingests a name twice;
3. joins the new names to the feed's raw rows and runs the batch normalizer;
4. overwrites only its own ``batch_id`` partition of the output, which makes a retried batch
   idempotent.

Progress lives in the stream checkpoint; there is no other state. Window functions are not
allowed on streams, which is why the per-batch work runs in ``foreachBatch``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from settlekit.functions.text import base_name

LANDING_SCHEMA = ("landing_id bigint, file_path string, feed string, landed_at timestamp, "
                  "byte_size bigint, archive_name string")


def ingested_names(spark: SparkSession, output_dir: str, before_batch: int) -> DataFrame:
    """File names already in the output, from batches before ``before_batch``."""
    try:
        out = spark.read.parquet(output_dir)
    except AnalysisException:
        return spark.createDataFrame([], "file_name string")
    return out.where(F.col("batch_id") < before_batch).select("file_name").distinct()


def first_landings(landings: DataFrame, feed: str) -> DataFrame:
    """Earliest landing per file name of one feed: ``file_name, first_landing_id``."""
    d = landings.where(F.col("feed") == feed).withColumn("file_name", base_name("file_path"))
    first = F.min(F.struct("landed_at", "landing_id"))
    return d.groupBy("file_name").agg(first["landing_id"].alias("first_landing_id"))


def make_batch_writer(spark: SparkSession, raw_rows: DataFrame, normalize: Callable[[DataFrame], DataFrame],
                      output_dir: str, feed: str) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = first_landings(batch, feed).join(ingested_names(spark, output_dir, batch_id), "file_name", "left_anti")
        # No broadcast hint: a first trigger may carry every file landed so far, so AQE decides
        # from the measured size of the new names whether to broadcast them.
        rows = normalize(raw_rows.join(new.select("file_name"), "file_name", "left_semi"))
        out = rows.join(new, "file_name").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output_dir)

    return write_batch


def start_ingest(spark: SparkSession, landing_path: str, raw_rows: DataFrame,
                 normalize: Callable[[DataFrame], DataFrame], output_dir: str, checkpoint_dir: str,
                 feed: str = "epay_local", available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are done."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_path)
    writer = stream.writeStream.foreachBatch(make_batch_writer(spark, raw_rows, normalize, output_dir, feed)).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Everything ingested so far."""
    return spark.read.parquet(output_dir).drop("batch_id")
