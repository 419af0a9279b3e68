import math
import os
import shutil

import duckdb
import pandas as pd

from litscope.operators import monitor as mon
from litscope.plans import monitor as plans
from litscope.streaming import monitor as mon_stream


def _events(odd_dir):
    con = duckdb.connect()
    df = con.execute(f"select * from '{odd_dir}/request_log.parquet'").df().drop_duplicates("event_id")

    def status(r):
        if r["type"] == "page":
            fail = bool(r["raised"]) or pd.isna(r["n_records"]) or r["n_records"] == 0
        else:
            ok = (not r["raised"]) and not pd.isna(r["http_status"]) and 200 <= r["http_status"] < 400
            fail = not ok
        return "failure" if fail else "success"

    df["status"] = df.apply(status, axis=1)
    return df


def test_status_and_counts_match_brute_force(spark, odd_dir):
    ev = _events(odd_dir)
    got = {r.event_id: r.status for r in plans.request_status(spark, odd_dir).collect()}
    assert got == dict(zip(ev["event_id"], ev["status"]))
    counts = {(r.type, r.status): (r.requests, r.exceptions) for r in plans.request_counts(spark, odd_dir).collect()}
    exp = ev.groupby(["type", "status"]).agg(n=("event_id", "size"), x=("raised", "sum"))
    assert counts == {k: (int(v.n), int(v.x)) for k, v in exp.iterrows()}


def test_histogram_is_cumulative_and_exact(spark, odd_dir):
    ev = _events(odd_dir)
    obs = ev[ev["duration_s"].notna()]
    rows = plans.duration_histogram(spark, odd_dir).collect()
    for r in rows:
        sub = obs[obs["type"] == r.type]
        assert r.bucket == int((sub["duration_s"] <= r.le).sum())
        assert r["count"] == len(sub)
        assert math.isclose(r["sum"], sub["duration_s"].sum(), rel_tol=1e-9)


def test_rates_match_window_brute_force(spark):
    # Made-up events around window edges.
    rows = [
        (1, 1, "2026-01-01 00:00:00", "page", "q", 200, 3, 0.01, False),
        (2, 1, "2026-01-01 00:04:59.999", "page", "q", 200, 0, 0.5, False),
        (3, 1, "2026-01-01 00:05:00", "fetch_id", "q", 429, None, 0.005, False),
        (3, 1, "2026-01-01 00:05:00", "fetch_id", "q", 429, None, 0.005, False),
        (4, 1, "2026-01-01 00:07:30", "fetch_metadata", "q", None, None, None, True),
    ]
    df = spark.createDataFrame(rows, "event_id long, run_id long, ts string, type string, query string, "
                               "http_status int, n_records int, duration_s double, raised boolean")
    df = df.withColumn("ts", df.ts.cast("timestamp"))
    ev = mon.with_status(mon.distinct_events(df))
    got = {(r.window_start.isoformat(), r.type, r.status): r.rate for r in mon.request_rates(ev).collect()}
    exp = {}
    for r in ev.collect():
        t = int(r.ts.timestamp())
        start = t - t % 15
        for k in range(20):
            ws = start - 15 * k
            key = (pd.Timestamp(ws, unit="s").isoformat(), r.type, r.status)
            exp[key] = exp.get(key, 0) + 1 / 300.0
    assert set(got) == set(exp)
    for k in exp:
        assert math.isclose(got[k], exp[k])
    buckets = mon.duration_bucket_rates(ev).collect()
    assert all(b.rate >= 0 for b in buckets)


def test_run_reports(spark, odd_dir):
    ev = _events(odd_dir)
    runs = {r.run_id: r for r in plans.run_summary(spark, odd_dir).collect()}
    for rid, g in ev.groupby("run_id"):
        r = runs[rid]
        assert r.page_requests == int((g["type"] == "page").sum())
        paper = g[(g["status"] == "success") & g["type"].isin(["page", "fetch_metadata"])]["n_records"].fillna(0).sum()
        assert r.papers == int(paper)
    last = plans.latest_run(spark, odd_dir).first()
    assert last.last_ts == max(r.last_ts for r in runs.values())
    yields = plans.query_yield(spark, odd_dir).collect()
    assert sum(y.requests for y in yields) == int(ev["query"].notna().sum())


def test_stream_counts_equal_batch_and_survive_restart(spark, odd_dir, tmp_path):
    src = tmp_path / "log"
    src.mkdir()
    con = duckdb.connect()
    df = con.execute(f"select * from '{odd_dir}/request_log.parquet'").df()
    half = len(df) // 2
    df.iloc[:half].to_parquet(src / "part-0.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for q in mon_stream.start_monitor(spark, str(src), out, ckpt):
        q.awaitTermination()
    df.iloc[half:].to_parquet(src / "part-1.parquet")
    for q in mon_stream.start_monitor(spark, str(src), out, ckpt):
        q.awaitTermination()
    got = {(r.type, r.status): r.requests for r in spark.read.parquet(os.path.join(out, "counts")).collect()}
    batch = {(r.type, r.status): r.requests for r in plans.request_counts(spark, odd_dir).collect()}
    # A row is late when its ts is more than 10 minutes behind the latest ts
    # that arrived before it (file order); late rows may be dropped, all
    # others count exactly once.
    ev = _events(odd_dir).set_index("event_id")["status"]
    latest, seen, floor = None, set(), {}
    for row in df.itertuples(index=False):
        ts = pd.Timestamp(row.ts)
        late = latest is not None and ts < latest - pd.Timedelta(minutes=10)
        latest = ts if latest is None or ts > latest else latest
        if not late and row.event_id not in seen:
            seen.add(row.event_id)
            key = (row.type, ev[row.event_id])
            floor[key] = floor.get(key, 0) + 1
    for k in batch:
        assert floor.get(k, 0) <= got.get(k, 0) <= batch[k]
    rates = mon_stream.current_rates(spark, out)
    assert rates.count() > 0
    shutil.rmtree(out)


def test_small_files_of_the_log_share_a_batch(spark, odd_dir, tmp_path):
    log = spark.read.parquet(os.path.join(odd_dir, "request_log.parquet"))
    log.repartition(12).write.parquet(str(tmp_path / "log"))
    out = str(tmp_path / "out")
    for q in mon_stream.start_monitor(spark, str(tmp_path / "log"), out, str(tmp_path / "ckpt")):
        q.awaitTermination()
    assert spark.read.parquet(os.path.join(out, "rates")).select("batch_id").distinct().count() == 1
    got = {(r.type, r.status): r.requests for r in spark.read.parquet(os.path.join(out, "counts")).collect()}
    assert got == {(r.type, r.status): r.requests for r in plans.request_counts(spark, odd_dir).collect()}


def test_metadata_stream_resumes_without_loss_or_repeat(spark, odd_dir, tmp_path):
    from litscope.plans import collect
    from litscope.streaming import metadata as meta_stream

    src = tmp_path / "resp"
    src.mkdir()
    con = duckdb.connect()
    df = con.execute(f"select * from '{odd_dir}/metadata_responses.parquet'").df()
    parts = [df.iloc[i::3] for i in range(3)]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts[0].to_parquet(src / "a.parquet")
    meta_stream.start_metadata_stream(spark, str(src), out, ckpt).awaitTermination()
    parts[1].to_parquet(src / "b.parquet")
    parts[2].to_parquet(src / "c.parquet")
    meta_stream.start_metadata_stream(spark, str(src), out, ckpt).awaitTermination()
    meta_stream.start_metadata_stream(spark, str(src), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    exp = sorted(tuple(r) for r in collect.collect_metadata(spark, odd_dir).collect())
    assert got == exp
