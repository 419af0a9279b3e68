"""Behaviour at the edges: odd pages, incomplete tables, long texts, sessions without settings."""

import os
import subprocess
import sys

import pytest
from litscope.plans import corpus

#: Made-up records.
RECORDS = [
    (1, "a", "Plants of the coast", "A Reed"), (2, "a", "plants of the coast", "B Okoro"),
    (3, "a", "Rivers", "N/A"), (4, "b", None, None),
]


def write_tables(spark, folder, small_dir, columns):
    table = spark.createDataFrame(RECORDS, "record_id long, dataset string, title string, authors string").select(*columns)
    table.write.parquet(os.path.join(folder, "paper_records.parquet"))
    for name in ("stop_words", "lexicon"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_missing_column_is_an_error(spark, tmp_path, small_dir):
    write_tables(spark, str(tmp_path), small_dir, ["record_id", "dataset", "title"])
    with pytest.raises(ValueError, match="authors"):
        corpus.clean_corpus(spark, str(tmp_path))


def test_corpus_stats_values(spark, tmp_path, small_dir):
    write_tables(spark, str(tmp_path), small_dir, ["record_id", "dataset", "title", "authors"])
    got = {r["dataset"]: r for r in corpus.corpus_stats(spark, str(tmp_path)).collect()}
    assert (got["a"]["n_records"], got["a"]["n_titles"], got["a"]["n_authors"]) == (3, 2, 2)
    assert got["a"]["avg_title_words"] == pytest.approx(5 / 3) and got["b"]["n_records"] == 1


def test_session_without_spark_settings(tmp_path, small_dir):
    code = ("import sys\nfrom litscope.session import build_session\nfrom litscope.plans import corpus\n"
            "spark = build_session('local[2]', shuffle_partitions=2)\nassert corpus.corpus_stats(spark, sys.argv[1]).count() == 4\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", code, small_dir], cwd=root, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)},
                         capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
