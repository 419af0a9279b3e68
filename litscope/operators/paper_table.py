"""A stored table of papers in hash buckets, where a merge rewrites only the buckets that it changes.

Files of a version are never altered.  A small map, written last, names the
version that each bucket was last written in, so readers see a merge whole or
not at all, and a merge that fails leaves the table as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litscope.operators.collect import RECORD_FIELDS
from litscope.session import materialize, release

#: What decides between two fetches of one paper: the later one, then the larger numbers.
ORDER = ["fetched_at", "response_id", "pos"]
COLUMNS = [*RECORD_FIELDS, "run_id", *ORDER]
#: Whether a fetched row replaces what is held of its paper.
NEWER = "held is null or struct(fetched_at, response_id, pos) > held"


class PaperTable:
    """One row per paper_id below ``path``: the fields, run and place of its latest fetch."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets

    def versions(self) -> list[int]:
        """Numbers of the complete versions, in order."""
        jvm = self.spark.sparkContext._jvm
        maps = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "maps", "*", "_SUCCESS"))
        found = maps.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(maps)
        return sorted(int(status.getPath().getParent().getName()) for status in found or [])

    def places(self, version: int | None = None) -> dict[int, int]:
        """The version that holds each bucket with rows; at most one entry for each bucket."""
        known = self.versions()
        if not known:
            return {}
        rows = self.spark.read.parquet(os.path.join(self.path, "maps", str(version or known[-1]))).collect()
        return {row["bucket"]: row["version"] for row in rows}

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table as of a version (the latest by default), or some of its buckets."""
        data = os.path.join(self.path, "data")
        paths = [os.path.join(data, f"version={v}", f"bucket={b}") for b, v in self.places(version).items() if buckets is None or b in buckets]
        columns = ["paper_id", *RECORD_FIELDS, "run_id", *ORDER]
        if paths:
            return self.spark.read.option("basePath", data).parquet(*paths).select(*columns)
        kinds = {"run_id": "long", "fetched_at": "timestamp", "response_id": "long", "pos": "int"}
        return self.spark.createDataFrame([], ", ".join(f"{name} {kinds.get(name, 'string')}" for name in columns))

    def merge(self, rows: DataFrame) -> int:
        """Merge fetched rows and return the number of buckets written.

        A paper's stored row is replaced only by a later fetch, so neither the
        order of merges nor their repetition matters.
        """
        return self.store(self.with_held(self.latest(rows, "paper_id")).where(NEWER).drop("held"))

    def merge_runs(self, rows: DataFrame) -> int:
        """Merge the fetched rows of many runs, one run after another in order of ``run_id``, and return the number of buckets written.

        Each paper's row goes through its runs by itself, so all runs take one
        pass over the table, and only the rows that the last run leaves are written.
        """
        before = Window.partitionBy("paper_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
        turns = self.with_held(self.latest(rows, "paper_id", "run_id"))
        replacing = turns.withColumn("held", F.greatest("held", F.max(F.struct(*ORDER)).over(before))).where(NEWER)
        left = replacing.groupBy("paper_id", "bucket").agg(F.max_by(F.struct(*COLUMNS), F.struct(*ORDER)).alias("row"))
        return self.store(left.select("paper_id", "row.*", "bucket"))

    def latest(self, rows: DataFrame, *keys: str) -> DataFrame:
        """The latest fetch for each value of the keys, with the bucket of its paper."""
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*COLUMNS), F.struct(*ORDER)).alias("row")).select("paper_id", "row.*")
        return latest.withColumn("bucket", F.pmod(F.xxhash64("paper_id"), F.lit(self.buckets)).cast("int"))

    def with_held(self, rows: DataFrame) -> DataFrame:
        """The rows with ``held``: the place of the fetch that the table holds of their paper, or null."""
        return rows.join(self.read().select("paper_id", F.struct(*ORDER).alias("held")), "paper_id", "left")

    def store(self, newer: DataFrame) -> int:
        newer = materialize(newer, "newer-papers")
        changed = [row["bucket"] for row in newer.select("bucket").distinct().collect()]
        if changed:
            self.write(newer, changed)
        release(newer)
        return len(changed)

    def write(self, newer: DataFrame, changed: list[int]) -> None:
        """A new version in which the changed buckets hold ``newer`` in place of the same papers' rows."""
        version = (self.versions() or [0])[-1] + 1
        bucket = F.pmod(F.xxhash64("paper_id"), F.lit(self.buckets)).cast("int")
        kept = self.read(buckets=changed).join(newer.select("paper_id"), "paper_id", "left_anti").withColumn("bucket", bucket)
        folder = os.path.join(self.path, "data", f"version={version}")
        kept.unionByName(newer).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        places = self.places() | dict.fromkeys(changed, version)
        table = self.spark.createDataFrame(sorted(places.items()), "bucket int, version int")
        table.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.path, "maps", str(version)))
