"""Explicit schemas of the landed tables and a reader for them.

Tables are read with a declared schema (never inferred) so that a changed
upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "search_queries": _schema(("query_id", L), ("query_text", S), ("origin", S), ("added_at", TS)),
    "lexicon": _schema(("word", S), ("pos", S), ("base", S)),
    "stop_words": _schema(("word", S), ("list", S)),
    "result_pages": _schema(
        ("page_id", L), ("run_id", L), ("query", S), ("page", I), ("url", S),
        ("fetched_at", TS), ("http_status", I), ("body", S),
    ),
    "serp_responses": _schema(
        ("response_id", L), ("run_id", L), ("query", S), ("page", I), ("fetched_at", TS),
        ("http_status", I), ("body", S),
    ),
    "id_responses": _schema(
        ("response_id", L), ("run_id", L), ("query", S), ("page", I), ("fetched_at", TS),
        ("http_status", I), ("body", S),
    ),
    "metadata_responses": _schema(
        ("response_id", L), ("run_id", L), ("batch", I), ("fetched_at", TS), ("http_status", I), ("body", S),
    ),
    "paper_records": _schema(
        ("record_id", L), ("dataset", S), ("title", S), ("abstract", S), ("authors", S),
        ("venue", S), ("publisher", S), ("year", S), ("doi", S),
    ),
    "paper_labels": _schema(("record_id", L), ("field", I), ("labeller", S)),
    "record_vectors": _schema(("record_id", L), ("vector", T.ArrayType(T.FloatType()))),
    "language_records": _schema(("record_id", L), ("language", S), ("title", S), ("abstract", S), ("authors", S)),
    "language_stop_words": _schema(("language", S), ("word", S)),
    "request_log": _schema(
        ("event_id", L), ("run_id", L), ("ts", TS), ("type", S), ("query", S), ("http_status", I),
        ("n_records", I), ("duration_s", D), ("raised", B),
    ),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}

# Tables whose rows carry long text; their scans are spread over all cores
# when the storage layout gives too few splits.
TEXT_TABLES = {"paper_records", "result_pages", "serp_responses", "metadata_responses", "id_responses"}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table under ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    if name in TEXT_TABLES:
        from litscope.session import spread

        df = spread(df)
    return df


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(directory, file-name glob) for streaming a table stored as one file or as a folder.

    A file stream source watches a folder; a table landed as a single file is
    watched through its parent folder restricted to that file name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return os.path.dirname(path.rstrip("/")), os.path.basename(path.rstrip("/"))
