"""Shards of near-equal size, with equal texts kept together.

Longest-processing-time scheduling: the largest group goes first, each to the
shard that holds least so far.  A corpus has too many groups for one heap, so
small groups are first bundled by the hash of their text.  Only groups larger
than an average bundle are scheduled alone, and of those there can be no more
than there are bundles; the heap therefore sees at most ``2 * bundles`` items
at every corpus size, and the shards differ by less than one small bundle
(unless one group alone exceeds a shard's fair share).
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.llm.columns import text_key
from litscope.session import materialize

ITEM_SCHEMA = "solo struct<hash:bigint,crc:bigint,bytes:bigint>, bundle int, shard int"


def least_loaded(weights: list[int], shards: int) -> list[int]:
    """Shard of each weight: heaviest first, always to the least loaded shard (lowest number on a tie)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(weights)
    for item in sorted(range(len(weights)), key=lambda i: (-weights[i], i)):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + weights[item], shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  bundles: int = 4096, rows_per_run: int = 200_000) -> DataFrame:
    """One row per input row: id, ``size``, ``text_crc32``, ``shard`` and its ``slot`` in that shard.

    The size of a row is its text's UTF-8 bytes plus one.  Null and empty texts
    count as equal and have size 1.  Slots of a shard run from 0 without gaps,
    in an order that depends on the rows alone; repeated rows get slots of
    their own.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key")), "sizes")
    size = F.col("key.bytes") + 1
    total = rows.agg(F.sum(size).alias("size"), F.count("*").alias("rows")).first()
    bundle = F.pmod(F.col("key.hash"), F.lit(bundles)).cast("int")
    groups = rows.groupBy("key").agg(F.sum(size).alias("weight"))
    alone = F.col("weight") * bundles > (total["size"] or 0)
    items = (groups.groupBy(F.when(alone, F.col("key")).alias("solo"), F.when(~alone, bundle).alias("bundle"))
             .agg(F.sum("weight").alias("weight")).collect())
    items.sort(key=lambda r: (r["solo"] or (), -1 if r["bundle"] is None else r["bundle"]))
    placed = least_loaded([r["weight"] for r in items], shards)
    plan = [(r["solo"], r["bundle"], shard) for r, shard in zip(items, placed, strict=True)]
    solo = spark.createDataFrame([p for p in plan if p[0] is not None], ITEM_SCHEMA)
    bundled = spark.createDataFrame([p for p in plan if p[0] is None], ITEM_SCHEMA)
    solo = solo.select(F.col("solo").alias("key"), F.col("shard").alias("solo_shard"))
    bundled = bundled.select("bundle", F.col("shard").alias("bundle_shard"))

    runs = max(1, -(-total["rows"] // rows_per_run))
    run = F.pmod(F.xxhash64("id", "key.hash"), F.lit(runs)).cast("int")
    placed_rows = (rows.join(F.broadcast(solo), "key", "left")
                   .withColumn("bundle", bundle).join(F.broadcast(bundled), "bundle", "left")
                   .select("id", "key", F.coalesce("solo_shard", "bundle_shard").alias("shard"), run.alias("run")))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed_rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
              .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "run").orderBy("id", "key")
    return (placed_rows.withColumn("nth", F.row_number().over(within) - 1)
            .join(starts, ["shard", "run"])
            .select(F.col("id").alias(id_col), (F.col("key.bytes") + 1).alias("size"),
                    F.col("key.crc").alias("text_crc32"), F.col("shard").cast("int").alias("shard"),
                    (F.col("start") + F.col("nth")).cast("long").alias("slot")))
