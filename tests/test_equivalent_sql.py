"""Each job with equivalent SQL returns exactly what the SQL states (DuckDB over the same tables)."""

import datetime
import math
import os

import duckdb
import pytest

from litscope.plans import collect, corpus, monitor, topics, vectors

TABLES = ["search_queries", "lexicon", "stop_words", "result_pages", "serp_responses", "id_responses",
          "metadata_responses", "paper_records", "paper_labels", "request_log", "embeddings"]

CASES = [
    ("normalize_missing", corpus.normalize_missing, corpus.NORMALIZE_MISSING_SQL),
    ("clean_authors", corpus.clean_authors, corpus.CLEAN_AUTHORS_SQL),
    ("tokenize_titles", corpus.tokenize_titles, corpus.TOKENIZE_TITLES_SQL),
    ("query_list", collect.query_list, collect.QUERY_LIST_SQL),
    ("page_request_plan", collect.page_request_plan, collect.PAGE_REQUEST_PLAN_SQL),
    ("collect_search_titles", collect.collect_search_titles, collect.COLLECT_SEARCH_TITLES_SQL),
    ("paper_ids_per_query", collect.paper_ids_per_query, collect.PAPER_IDS_PER_QUERY_SQL),
    ("collect_paper_ids", collect.collect_paper_ids, collect.COLLECT_PAPER_IDS_SQL),
    ("plan_metadata_batches", collect.plan_metadata_batches, collect.PLAN_METADATA_BATCHES_SQL),
    ("collect_metadata", collect.collect_metadata, collect.COLLECT_METADATA_SQL),
    ("latest_paper_metadata", collect.latest_paper_metadata, collect.LATEST_PAPER_METADATA_SQL),
    ("paper_history", collect.paper_history, collect.PAPER_HISTORY_SQL),
    ("enrich_ids", collect.enrich_ids, collect.ENRICH_IDS_SQL),
    ("request_status", monitor.request_status, monitor.REQUEST_STATUS_SQL),
    ("duration_histogram", monitor.duration_histogram, monitor.DURATION_HISTOGRAM_SQL),
    ("request_counts", monitor.request_counts, monitor.REQUEST_COUNTS_SQL),
    ("request_rates", monitor.request_rates, monitor.REQUEST_RATES_SQL),
    ("duration_bucket_rates", monitor.duration_bucket_rates, monitor.DURATION_BUCKET_RATES_SQL),
    ("latest_run", monitor.latest_run, monitor.LATEST_RUN_SQL),
    ("run_summary", monitor.run_summary, monitor.RUN_SUMMARY_SQL),
    ("lookup_retries", monitor.lookup_retries, monitor.LOOKUP_RETRIES_SQL),
    ("query_yield", monitor.query_yield, monitor.QUERY_YIELD_SQL),
    ("l2_normalize", vectors.l2_normalize, vectors.L2_NORMALIZE_SQL),
    ("embedding_stats", vectors.embedding_stats, vectors.EMBEDDING_STATS_SQL),
    ("cluster_distribution", vectors.cluster_distribution, vectors.CLUSTER_DISTRIBUTION_SQL),
    ("topic_confidence", vectors.topic_confidence, vectors.TOPIC_CONFIDENCE_SQL),
    ("silhouette_score", vectors.silhouette_score, vectors.SILHOUETTE_SCORE_SQL),
    ("topic_distribution", topics.topic_distribution, topics.TOPIC_DISTRIBUTION_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_equivalent_sql(spark, tables, name, job, sql):
    d, con = tables
    got = _rows(job(spark, d).collect())
    exp = _rows(con.execute(sql).fetchall())
    assert got == exp
