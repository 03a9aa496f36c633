"""The stored clip summaries against summaries of the whole catalog."""

from __future__ import annotations

from pyspark.sql import functions as F

from sidecar_lake.operators.search import summarize_clips
from sidecar_lake.plans.summary_table import read_summaries, refresh_summaries
from sidecar_lake.sinks.catalog_writer import append_rows
from sidecar_lake.sources.catalog import open_catalog
from sidecar_lake.sources.tables import detections


def rows(summaries):
    return sorted(repr(tuple(r)) for r in summaries.collect())


def test_refresh_follows_added_rows(spark, small_dir, work_dir):
    root, table = f"{work_dir}/catalog", f"{work_dir}/clip-summaries"
    refresh_summaries(spark, root, table)
    given = detections(spark, small_dir)
    late = F.pmod(F.xxhash64("clip_id", "date"), F.lit(5)) == 0
    append_rows(spark, root, given.where(~late))
    refresh_summaries(spark, root, table)
    assert rows(read_summaries(spark, table)) == rows(summarize_clips(given.where(~late)))
    # Known clips gain a date far from their others; some clips are new.
    moved = given.where(late).limit(50).withColumn("date", F.date_add("date", 400)).withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 400 DAYS"))
    append_rows(spark, root, given.where(late))
    append_rows(spark, root, moved)
    for _ in range(2):
        refresh_summaries(spark, root, table, overlap_hours=0)
        assert rows(read_summaries(spark, table)) == rows(summarize_clips(open_catalog(spark, root)))
    versions = spark.read.parquet(f"{table}/summaries")
    assert versions.agg(F.max("version")).first()[0] == 2


def test_refresh_repeated_after_a_crash(spark, small_dir, work_dir):
    root, table = f"{work_dir}/catalog", f"{work_dir}/clip-summaries"
    some = detections(spark, small_dir).where("tier = 'near_misses'")
    append_rows(spark, root, some)
    refresh_summaries(spark, root, table)
    # As if the refresh had stopped before recording what it had seen.
    spark.read.parquet(f"{table}/summaries").write.parquet(f"{work_dir}/stopped/summaries")
    append_rows(spark, root, some)
    refresh_summaries(spark, root, f"{work_dir}/stopped")
    assert rows(read_summaries(spark, f"{work_dir}/stopped")) == rows(summarize_clips(some.union(some)))
