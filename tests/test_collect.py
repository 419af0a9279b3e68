import json

import duckdb
from pyspark.sql import functions as F
from litscope.plans import collect as plans

# Made-up result page covering blocks without info, title, link or author line.
PAGE = """
<div class="gs_r gs_or"><div class="gs_ri">
  <h3 class="gs_rt"><a href="https://example.org/1">Soil <b>maps</b> &amp; rain</a></h3>
  <div class="gs_a">A Reed - Field Notes, 2020</div></div></div>
<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt">No link</h3></div></div>
<div class="gs_r"><div class="gs_ri"><div class="gs_a">No title</div></div></div>
<div class="gs_r"><h3 class="gs_rt">No info block</h3></div>
<script>var s = '</p><div class="gs_r">';</script>
<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt">Unclosed <i>tail
"""


def _responses(spark, bodies, status=200):
    return spark.createDataFrame(
        [(i, "q", 0, status if not isinstance(b, tuple) else b[0], b if not isinstance(b, tuple) else b[1])
         for i, b in enumerate(bodies)],
        "response_id long, query string, page int, http_status int, body string",
    )


def test_collect_jobs_on_odd_tables(spark, odd_dir):
    con = duckdb.connect()
    n_pages = plans.collect_html_titles(spark, odd_dir).count()
    assert n_pages >= 0
    ids = plans.collect_paper_ids(spark, odd_dir)
    assert ids.count() == ids.select("paper_id").distinct().count()
    batches = plans.plan_metadata_batches(spark, odd_dir).collect()
    assert sum(b.n for b in batches) == ids.count()
    meta = plans.collect_metadata(spark, odd_dir)
    assert meta.where(F.col("paper_id").isNull() | (F.col("paper_id") == "")).count() == 0
    enriched = plans.enrich_ids(spark, odd_dir)
    assert enriched.count() == enriched.select("paper_id").distinct().count()
    assert con is not None


def test_records_csv_roundtrip_is_exact(spark, odd_dir, tmp_path):
    from litscope.plans import corpus

    got = {r.record_id: tuple(r) for r in corpus.records_csv_roundtrip(spark, odd_dir, str(tmp_path / "csv")).collect()}
    con = duckdb.connect()
    exp = con.execute(f"select * from '{odd_dir}/paper_records.parquet'").fetchall()
    assert len(got) == len(exp)
    for row in exp:
        assert got[row[0]] == tuple([row[0]] + [("" if v is None else v) for v in row[1:]])
