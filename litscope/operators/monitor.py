"""Request-log analytics: status rules, duration histograms, rates and run summaries.

The log holds one event per request; a delivery may repeat an event as an
identical row, so every report first keeps one row per ``event_id``.
Sliding-window rates are computed from 15-second cells: events are counted
per cell first and each cell is then spread over the windows containing it,
so the 20-fold window replication applies to cell counts, not to events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cumulative histogram bucket bounds (seconds) of the request-duration metric.
DURATION_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]

API_TYPES = ["fetch_id", "fetch_metadata"]
PAPER_TYPES = ["page", "fetch_metadata"]


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries are identical copies)."""
    return log.dropDuplicates(["event_id"])


def status_expr() -> Column:
    """'success' or 'failure' by the collectors' rules.

    A page fails when it raised or gave no records (even with HTTP 200); an
    API call succeeds only without an exception and with a 2xx/3xx status.
    """
    page_fail = F.col("raised") | F.coalesce(F.col("n_records") == 0, F.lit(True))
    api_ok = (~F.col("raised")) & F.col("http_status").isNotNull() & (F.col("http_status") >= 200) & (F.col("http_status") < 400)
    fail = F.when(F.col("type") == "page", page_fail).otherwise(~F.coalesce(api_ok, F.lit(False)))
    return F.when(fail, F.lit("failure")).otherwise(F.lit("success"))


def with_status(events: DataFrame) -> DataFrame:
    return events.withColumn("status", status_expr())


def papers_expr() -> Column:
    """Records a success event of a paper-carrying type contributes (0 otherwise)."""
    ok = (F.col("status") == "success") & F.col("type").isin(PAPER_TYPES)
    return F.when(ok, F.coalesce(F.col("n_records"), F.lit(0))).otherwise(F.lit(0)).cast("long")


def request_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("type", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("raised")).alias("exceptions")
    )


def duration_histogram(events: DataFrame, bounds: list[float] = DURATION_BOUNDS) -> DataFrame:
    """Cumulative bucket counts per type on ``bounds``, with sum and count, in one pass."""
    obs = events.where(F.col("duration_s").isNotNull())
    aggs = [F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
    per_type = obs.groupBy("type").agg(*aggs, F.sum("duration_s").alias("sum"), F.count(F.lit(1)).alias("count"))
    rows = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"b{i}").alias("bucket")) for i, b in enumerate(bounds)])
    return per_type.select("type", F.inline(rows), "sum", "count")


CELL_US = 15_000_000
WINDOW_CELLS = 20
WINDOW_SECONDS = 300.0


def _cell_start(ts: Column) -> Column:
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(CELL_US))


def _spread_cells(cells: DataFrame) -> DataFrame:
    """Each 15-second cell lies in the 20 five-minute windows starting at most 285 s before it."""
    return cells.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_CELLS - 1))).alias("_k")
    ).withColumn("_ws", F.col("_cell") - F.col("_k") * F.lit(CELL_US))


def request_rates(events: DataFrame) -> DataFrame:
    """Events per second by window, type and status over [start, start + 300 s) windows every 15 s."""
    cells = events.groupBy(_cell_start(F.col("ts")).alias("_cell"), "type", "status").agg(F.count(F.lit(1)).alias("_n"))
    win = _spread_cells(cells).groupBy("_ws", "type", "status").agg(F.sum("_n").alias("_n"))
    return win.select(
        F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(int(WINDOW_SECONDS * 1_000_000))).alias("window_end"),
        "type", "status", (F.col("_n") / F.lit(WINDOW_SECONDS)).alias("rate"),
    )


def duration_bucket_rates(events: DataFrame, bounds: list[float] = DURATION_BOUNDS) -> DataFrame:
    """Per-second rate of each cumulative duration bucket by window and type."""
    obs = events.where(F.col("duration_s").isNotNull())
    aggs = [F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
    cells = obs.groupBy(_cell_start(F.col("ts")).alias("_cell"), "type").agg(*aggs)
    win = _spread_cells(cells).groupBy("_ws", "type").agg(*[F.sum(f"b{i}").alias(f"b{i}") for i in range(len(bounds))])
    rows = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"b{i}").alias("n")) for i, b in enumerate(bounds)])
    return win.select(F.timestamp_micros("_ws").alias("window_start"), "type", F.inline(rows)).select(
        "window_start", "type", "le", (F.col("n") / F.lit(WINDOW_SECONDS)).alias("rate")
    )


def run_summary(events: DataFrame) -> DataFrame:
    """Per run: query, time span, page and API requests and failures, papers collected."""
    page = F.col("type") == "page"
    api = F.col("type").isin(API_TYPES)
    failed = F.col("status") == "failure"
    return events.groupBy("run_id").agg(
        F.min("query").alias("query"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(page).alias("page_requests"),
        F.count_if(page & failed).alias("page_failures"),
        F.count_if(api).alias("api_requests"),
        F.count_if(api & failed).alias("api_failures"),
        F.sum(papers_expr()).alias("papers"),
    )


def latest_run(events: DataFrame) -> DataFrame:
    """Last event time, the run whose last event is latest (ties: larger run_id), its length and papers."""
    runs = events.groupBy("run_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum(papers_expr()).alias("papers")
    )
    pick = runs.agg(
        F.max("last_ts").alias("last_ts"),
        F.max_by(F.struct("run_id", "first_ts", "last_ts", "papers"), F.struct("last_ts", "run_id")).alias("_r"),
    )
    secs = (F.unix_micros(F.col("_r.last_ts")) - F.unix_micros(F.col("_r.first_ts"))) / F.lit(1_000_000.0)
    return pick.select(
        "last_ts", F.col("_r.run_id").alias("run_id"), secs.alias("run_seconds"),
        F.coalesce(F.col("_r.papers"), F.lit(0)).cast("long").alias("papers"),
    )


def query_yield(events: DataFrame) -> DataFrame:
    """Per non-null query: runs, requests, failures and papers."""
    return events.where(F.col("query").isNotNull()).groupBy("query").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "failure").alias("failures"),
        F.sum(papers_expr()).alias("papers"),
    )


def over_earlier(rows: DataFrame, keys: list[str], part: str, order: list[str], fold: Callable[[Column | str], Column], value: Column, name: str) -> DataFrame:
    """The rows with ``fold`` (a sum or maximum) of ``value`` over all earlier rows of their ``keys``; null for the first.

    Rows are folded within parts, whose order must agree with ``order``, and the
    parts' results among themselves, so no task sorts all rows of a key.
    """
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_value", value)
    parts = rows.groupBy(*keys, part).agg(fold("_value").alias("_part")).select(*keys, part, fold("_part").over(before).alias("_before"))
    folded = rows.select("*", fold("_value").over(within).alias("_within")).join(parts, [*keys, part])
    both = F.array_compact(F.array("_within", "_before"))
    total = F.array_max(both) if fold is F.max else F.when(F.size(both) > 0, F.aggregate(both, F.lit(0).cast("long"), lambda a, b: a + b))
    return folded.withColumn(name, total).drop("_value", "_within", "_before")


def lookup_retries(events: DataFrame, most: int = 5) -> DataFrame:
    """API lookups rebuilt from their attempts, numbered from 1 within run and type.

    A lookup ends with its first success ('success') or its failure number
    ``most`` ('skipped'); one that the log leaves unfinished is 'open'.
    """
    keys, order = ["run_id", "type"], ["ts", "event_id"]
    calls = (events.where(F.col("type").isin(API_TYPES))
             .select(*keys, *order, F.date_trunc("hour", "ts").alias("hour"), (F.col("status") == "success").alias("ok"),
                     F.coalesce(F.col("http_status") == 429, F.lit(False)).alias("refused")))
    nth = lambda rows, name: over_earlier(rows, keys, "hour", order, F.sum, F.lit(1).cast("long"), name).withColumn(name, F.coalesce(name, F.lit(0)) + 1)
    calls = over_earlier(nth(calls, "nth"), keys, "hour", order, F.max, F.when(F.col("ok"), F.col("nth")), "last_ok")
    tried = F.pmod(F.col("nth") - F.coalesce("last_ok", F.lit(0)) - 1, F.lit(most))
    lookups = calls.groupBy(*keys, (F.col("nth") - tried).alias("first")).agg(
        F.count("*").cast("int").alias("attempts"), F.count_if("refused").cast("int").alias("refused"), F.bool_or("ok").alias("ok"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    lookups = nth(lookups.select("*", F.col("first_ts").alias("ts"), F.col("first").alias("event_id"), F.date_trunc("hour", "first_ts").alias("hour")), "lookup")
    outcome = F.when(F.col("ok"), "success").when(F.col("attempts") == most, "skipped").otherwise("open")
    seconds = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)
    return lookups.select(*keys, "lookup", "attempts", "refused", outcome.alias("outcome"), "first_ts", seconds.alias("seconds"))
