"""The request log read as a stream: status counts and sliding-window rates kept current.

Both outputs deduplicate repeated deliveries by ``event_id`` within a
ten-minute watermark and checkpoint their state, so a stopped job resumes
where it left off without counting an event twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.operators import monitor as mon
from litscope.sources.tables import SCHEMAS, stream_location


def read_log_stream(spark: SparkSession, path: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The landed request log as a stream of appended Parquet files, with its declared schema.

    Every micro-batch opens all state and reports on it to the driver, however
    few rows it has, so batches are bounded by bytes and not by files.
    """
    folder, glob = stream_location(spark, path)
    reader = spark.readStream.schema(SCHEMAS["request_log"]).option("maxBytesPerTrigger", bytes_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def deduplicated(stream: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    return stream.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["event_id"])


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _append_versions(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def start_monitor(spark: SparkSession, log_path: str, out_dir: str, checkpoint_dir: str,
                  watermark: str = "10 minutes", available_now: bool = True):
    """Start the two monitoring queries; returns them (already running).

    ``counts``: requests by type and status, rewritten whole after each
    micro-batch.  ``rates``: per-window counts in update mode, appended with
    their batch id, so the latest version of each window is the current one.
    """
    events = mon.with_status(deduplicated(read_log_stream(spark, log_path), watermark))
    counts = events.groupBy("type", "status").agg(F.count(F.lit(1)).alias("requests"))
    rates = events.groupBy(F.window("ts", "5 minutes", "15 seconds"), "type", "status").agg(
        F.count(F.lit(1)).alias("n")
    )

    def run(df: DataFrame, mode: str, name: str, sink):
        w = df.writeStream.outputMode(mode).option("checkpointLocation", os.path.join(checkpoint_dir, name))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 seconds")
        return w.foreachBatch(sink).start()

    return [
        run(counts, "complete", "counts", _overwrite(os.path.join(out_dir, "counts"))),
        run(rates, "update", "rates", _append_versions(os.path.join(out_dir, "rates"))),
    ]


def current_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest version of each (window, type, status) written by the rates query."""
    versions = spark.read.parquet(os.path.join(out_dir, "rates"))
    latest = versions.groupBy("window", "type", "status").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "type", "status", (F.col("n") / F.lit(300.0)).alias("rate"),
    )
