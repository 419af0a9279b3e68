"""Dashboard and report jobs over the request log, batch and streaming."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from litscope.operators import monitor as mon
from litscope.session import scratch_dir
from litscope.sources.tables import read_table, table_path
from litscope.streaming import metadata as meta_stream
from litscope.streaming import monitor as mon_stream


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct logged events with their success/failure status."""
    return mon.with_status(mon.distinct_events(read_table(spark, base_dir, "request_log")))


def request_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return events(spark, base_dir).select("event_id", "type", "status")


def duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.duration_histogram(events(spark, base_dir))


def request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.request_counts(events(spark, base_dir))


def request_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.request_rates(events(spark, base_dir))


def duration_bucket_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.duration_bucket_rates(events(spark, base_dir))


def latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.latest_run(events(spark, base_dir))


def lookup_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many attempts each API lookup took, how long, and which were given up."""
    return mon.lookup_retries(events(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.run_summary(events(spark, base_dir))


def query_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.query_yield(events(spark, base_dir))


def monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the monitoring stream over the whole landed log and return the current counts."""
    work = scratch_dir(spark, "monitor")
    queries = mon_stream.start_monitor(
        spark, table_path(base_dir, "request_log"), os.path.join(work, "out"), os.path.join(work, "checkpoint")
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(os.path.join(work, "out", "counts")).select("type", "status", "requests")


def collect_metadata_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten the landed metadata responses as a stream and return the appended table."""
    work = scratch_dir(spark, "metadata-stream")
    q = meta_stream.start_metadata_stream(
        spark, table_path(base_dir, "metadata_responses"), os.path.join(work, "out"), os.path.join(work, "checkpoint")
    )
    q.awaitTermination()
    return spark.read.schema(q_schema(spark)).parquet(os.path.join(work, "out"))


def q_schema(spark: SparkSession):
    from litscope.sources import responses
    from litscope.sources.tables import SCHEMAS

    empty = spark.createDataFrame([], SCHEMAS["metadata_responses"])
    return responses.metadata_records(empty, "response_id").select(*meta_stream.FLAT_COLUMNS).schema


# Equivalent SQL (DuckDB dialect, tables as views under their own names) stating
# what the request-log reports return, used by the tests to check the jobs.
EVENTS_CTE = """
WITH ev AS (
  SELECT *,
    CASE WHEN (CASE WHEN type = 'page' THEN raised OR coalesce(n_records = 0, true)
                    ELSE NOT coalesce(NOT raised AND http_status IS NOT NULL
                                      AND http_status >= 200 AND http_status < 400, false) END)
         THEN 'failure' ELSE 'success' END AS status
  FROM (SELECT DISTINCT ON (event_id) * FROM request_log)
)
"""

REQUEST_STATUS_SQL = EVENTS_CTE + "SELECT event_id, type, status FROM ev"

REQUEST_COUNTS_SQL = EVENTS_CTE + """
SELECT type, status, count(*) AS requests, count(*) FILTER (WHERE raised) AS exceptions
FROM ev GROUP BY type, status
"""

DURATION_HISTOGRAM_SQL = EVENTS_CTE + """
, b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                       'infinity'::DOUBLE]) AS le)
SELECT o.type, b.le, count(*) FILTER (WHERE o.duration_s <= b.le) AS bucket,
       sum(o.duration_s) AS sum, count(*) AS count
FROM (SELECT type, duration_s FROM ev WHERE duration_s IS NOT NULL) o, b
GROUP BY o.type, b.le
"""

REQUEST_RATES_SQL = EVENTS_CTE + """
, cells AS (
  SELECT epoch_us(ts) - (epoch_us(ts) % 15000000) AS cell, type, status, count(*) AS n
  FROM ev GROUP BY ALL
), win AS (
  SELECT cell - k * 15000000 AS ws, type, status, sum(n) AS n
  FROM cells, (SELECT unnest(range(20)) AS k) GROUP BY ALL
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       type, status, n / 300.0 AS rate
FROM win
"""

DURATION_BUCKET_RATES_SQL = EVENTS_CTE + """
, b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                       'infinity'::DOUBLE]) AS le),
obs AS (SELECT epoch_us(ts) - (epoch_us(ts) % 15000000) AS cell, type, duration_s
        FROM ev WHERE duration_s IS NOT NULL),
win AS (SELECT cell - k * 15000000 AS ws, type, duration_s FROM obs, (SELECT unnest(range(20)) AS k))
SELECT make_timestamp(ws) AS window_start, type, le, count(*) FILTER (WHERE duration_s <= le) / 300.0 AS rate
FROM win, b GROUP BY ws, type, le
"""

PAPERS_EXPR = """CASE WHEN status = 'success' AND type IN ('page', 'fetch_metadata')
                     THEN coalesce(n_records, 0) ELSE 0 END"""

LATEST_RUN_SQL = EVENTS_CTE + f"""
, runs AS (SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts, sum({PAPERS_EXPR}) AS papers
           FROM ev GROUP BY run_id)
SELECT (SELECT max(last_ts) FROM runs) AS last_ts, run_id,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS run_seconds, coalesce(papers, 0) AS papers
FROM runs ORDER BY last_ts DESC, run_id DESC LIMIT 1
"""

RUN_SUMMARY_SQL = EVENTS_CTE + f"""
SELECT run_id, min(query) AS query, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE type = 'page') AS page_requests,
       count(*) FILTER (WHERE type = 'page' AND status = 'failure') AS page_failures,
       count(*) FILTER (WHERE type IN ('fetch_id', 'fetch_metadata')) AS api_requests,
       count(*) FILTER (WHERE type IN ('fetch_id', 'fetch_metadata') AND status = 'failure') AS api_failures,
       sum({PAPERS_EXPR}) AS papers
FROM ev GROUP BY run_id
"""

QUERY_YIELD_SQL = EVENTS_CTE + f"""
SELECT query, count(DISTINCT run_id) AS runs, count(*) AS requests,
       count(*) FILTER (WHERE status = 'failure') AS failures, sum({PAPERS_EXPR}) AS papers
FROM ev WHERE query IS NOT NULL GROUP BY query
"""

MONITOR_STREAM_SQL = EVENTS_CTE + "SELECT type, status, count(*) AS requests FROM ev GROUP BY type, status"

LOOKUP_RETRIES_SQL = f"""
WITH RECURSIVE calls AS (
  SELECT l.run_id, l.type, l.event_id, l.ts, l.http_status, s.status,
         row_number() OVER (PARTITION BY l.run_id, l.type ORDER BY l.ts, l.event_id) AS nth
  FROM (SELECT DISTINCT ON (event_id) * FROM request_log) l JOIN ({REQUEST_STATUS_SQL}) s USING (event_id)
  WHERE l.type IN ('fetch_id', 'fetch_metadata')
), walk AS (
  SELECT *, 1::BIGINT AS lookup, 1 AS attempt FROM calls WHERE nth = 1
  UNION ALL
  SELECT c.*, w.lookup + (w.status = 'success' OR w.attempt = 5)::INT,
         CASE WHEN w.status = 'success' OR w.attempt = 5 THEN 1 ELSE w.attempt + 1 END
  FROM walk w JOIN calls c ON c.run_id = w.run_id AND c.type = w.type AND c.nth = w.nth + 1
)
SELECT run_id, type, lookup, count(*)::INT AS attempts, count(*) FILTER (http_status = 429)::INT AS refused,
       CASE WHEN bool_or(status = 'success') THEN 'success' WHEN count(*) = 5 THEN 'skipped' ELSE 'open' END AS outcome,
       min(ts) AS first_ts, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
FROM walk GROUP BY run_id, type, lookup
"""
