"""One current version of every payment, kept up to date while files arrive, are sent again or come late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from settlekit.functions.text import base_name
from settlekit.session import scratch_dir
from settlekit.sources.tables import read_table

LINE = ["file_name", "line_no"]


def start_current_versions(payments: DataFrame, landings: DataFrame, checkpoint_dir: str) -> StreamingQuery:
    """Take in what has arrived of the stream ``payments`` and stop; the next call goes on from there.

    Every different line (file_name, line_no) is a version of the payment named by payment_ref. The version
    whose file landed last (``landings``: file_path, landed_at) is the current one; files that never landed
    come before all others, ties go to the greater file name, then to the greater line.

    The stored row of a payment is updated in the stream's state, which holds that version, the number of
    versions, and checksums that tell whether any differ. All of these can be merged in any order, so the
    result doesn't depend on the order of arrival, and lines are combined per task before the shuffle.
    """
    arrivals = landings.groupBy(base_name("file_path").alias("file_name")).agg(F.min("landed_at").alias("landed_at"))
    content = F.md5(F.to_json(F.struct(*[c for c in payments.columns if c not in LINE])))
    version = F.struct("landed_at", *LINE, *[c for c in payments.columns if c not in LINE])
    stored = payments.dropDuplicates(LINE).join(arrivals, "file_name", "left").withColumn("content", content).groupBy("payment_ref").agg(
        F.max(version).alias("current"), F.count(F.lit(1)).alias("versions"), F.min("content").alias("least"), F.max("content").alias("most"))
    return stored.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True).start()


def current_versions(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The payments stored so far, with versions (their number) and changed (whether two of them differ)."""
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint_dir)
    # The state names its fields after functions, so two of them are called alike.
    named = StructType([StructField(n, f.dataType) for n, f in zip(("current", "versions", "least", "most"), state.schema["value"].dataType)])
    stored = state.select(F.col("value").cast(named).alias("value")).select("value.*")
    return stored.select("current.*", "versions", (F.col("least") != F.col("most")).alias("changed")).drop("landed_at")


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    # A stream reads a folder or a pattern; the pattern finds a table that is a single file, too.
    stream = spark.readStream.schema(read_table(spark, data_dir, "gateway_payments").schema).parquet(
        f"{data_dir.rstrip('/')}/gateway_payments.parquet*")
    progress = scratch_dir(spark, "current-payments")
    start_current_versions(stream, read_table(spark, data_dir, "landed_files"), progress).awaitTermination()
    return current_versions(spark, progress).select("payment_ref", *[c for c in stream.columns if c != "payment_ref"], "versions", "changed")
