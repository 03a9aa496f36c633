"""Exact deduplication through an extendible-hash index whose buckets are owned by tasks."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidecar_lake.llm.frames import SPACES, small, whole_row, with_outputs
from sidecar_lake.session import stage

BUCKET_ROWS = 4_000
# Buckets grow beyond that once there would be more of them than the driver should plan with.
MOST_BUCKETS = 1 << 16
TASK_BYTES = 128 << 20


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def split_directory(counts: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int, int]]:
    """Buckets of an extendible-hash directory as (first slot, slots, rows).

    ``counts`` has the rows per hash prefix of ``depth`` bits. The directory
    starts as one bucket; an overfull bucket is split by one more bit, doubling
    the directory where needed, down to single prefixes.
    """
    buckets, waiting = [], [(0, 1 << depth, sorted(counts.items()))]
    while waiting:
        first, slots, inside = waiting.pop()
        rows = sum(n for _, n in inside)
        if rows <= capacity or slots == 1:
            buckets.append((first, slots, rows))
            continue
        half = first + slots // 2
        waiting.append((half, slots // 2, [x for x in inside if x[0] >= half]))
        waiting.append((first, slots // 2, [x for x in inside if x[0] < half]))
    return sorted(buckets)


def exact_duplicates(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Mark all but one of the documents whose texts are equal up to white space.

    Adds ``keep_id`` (id of the document that stays: the smallest, nulls last),
    ``group_size``, ``text_sha256`` (of the normalised text) and ``kept``; of
    repeated rows exactly one is kept.

    A first pass counts hash prefixes and splits the directory until no bucket
    holds more than ``bucket_rows`` rows, or than a 65,536th of all. A second pass
    sends each row once to the task that owns its bucket and others; there rows chained under one hash are told apart
    by their bytes. A bucket that more bits cannot split, because one text
    fills it, continues on overflow pages with owners of their own; only the
    first row of each page is then compared across pages.

    A null text counts as empty. An empty table gives an empty result. Input
    columns named like an output are replaced.
    """
    spark = docs.sparkSession
    key = F.xxhash64(normalised(F.col("text")))
    total = docs.count()
    bucket_rows = max(bucket_rows, ceil(total / MOST_BUCKETS))
    depth = min(40, max(0, ceil(log2(max(1, total) / bucket_rows))) + 4)
    # The hash's upper bits, moved to 0 and above, are the slot in the directory.
    slot = F.shiftrightunsigned("_key", 64 - depth)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    counted = docs.select(key.alias("_key"), size.alias("_size")).groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size"))
    counts = counted.collect()
    buckets = split_directory({r["slot"]: r["n"] for r in counts}, depth, bucket_rows)
    slots = [
        (first + i, number, max(1, ceil(rows / bucket_rows)))
        for number, (first, width, rows) in enumerate(buckets)
        for i in range(width)
    ]
    directory = small(spark.createDataFrame(slots, "_slot long, bucket long, pages int"), 24 * len(slots))

    rows = docs.select(whole_row(docs).alias("row"), key.alias("_key"), F.monotonically_increasing_id().alias("_at"))
    dealt = rows.join(directory, slot == F.col("_slot")).withColumn("page", F.pmod("_at", "pages").cast("int"))
    pages = sum(pages for _, pages in {(number, pages) for _, number, pages in slots})
    least = 4 * spark.sparkContext.defaultParallelism
    owners = max(1, min(pages, max(least, ceil(sum(r["size"] for r in counts) / TASK_BYTES))))
    owned = dealt.select("row", "_key", "_at", "bucket", "page", "pages").repartition(owners, "bucket", "page")

    text = normalised(F.col("row.text"))
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), F.col("_at").alias("at"))
    chain = Window.partitionBy("bucket", "page", "_key", "_text")
    indexed = owned.withColumn("_text", text).select(
        "row",
        "pages",
        order.alias("own"),
        F.min(order).over(chain).alias("first"),
        F.count(F.lit(1)).over(chain).alias("n"),
        F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"),
    )
    stored = stage(indexed, "exact-index")

    alone = stored.where("pages = 1").select("row", "text_sha256", "own", "first", "n")
    paged = stored.where("pages > 1")
    merged = (
        paged.where(F.col("own") == F.col("first"))
        .groupBy(F.col("text_sha256").alias("sha"))
        .agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    )
    joined = paged.select("row", "text_sha256", "own").join(merged, F.col("text_sha256") == F.col("sha"))
    both = alone.union(joined.select("row", "text_sha256", "own", "first", "n")).select(
        "row",
        F.col("first.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        "text_sha256",
        (F.col("own.at") == F.col("first.at")).alias("kept"),
    )
    return with_outputs(both, "row", docs.columns, ["keep_id", "group_size", "text_sha256", "kept"])
