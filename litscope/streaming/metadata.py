"""Metadata responses flattened continuously as they land.

The flattening is stateless, so the file sink plus the checkpoint give
exactly-once output: after a stop, the query resumes with the first file it
had not committed, and the result never depends on how files were grouped
into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from litscope.sources import responses
from litscope.sources.tables import SCHEMAS, stream_location

FLAT_COLUMNS = ["response_id", "pos", "paper_id", "title", "abstract", "authors", "venue", "publisher", "year", "doi"]


def start_metadata_stream(spark: SparkSession, source_path: str, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True, files_per_trigger: int = 1):
    """Start appending flattened records from ``source_path`` to the Parquet table ``out_dir``."""
    folder, glob = stream_location(spark, source_path)
    reader = spark.readStream.schema(SCHEMAS["metadata_responses"]).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(folder)
    flat = responses.metadata_records(stream, "response_id").select(*FLAT_COLUMNS)
    w = flat.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start(out_dir)
