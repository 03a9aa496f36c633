"""Other footage of near misses, for clips of any length."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from threading import Timer

from pyspark.sql import functions as F

from sidecar_lake.operators.near_misses import near_miss_other_footage


def test_clips_of_any_length_meet_once(spark):
    draw = random.Random(20)
    clips = []
    for i in range(60):
        start = datetime(2026, 9, 1, tzinfo=timezone.utc) + timedelta(seconds=draw.randrange(200_000))
        # From an instant to decades, as of a device whose clock was set right while it recorded.
        lasts = timedelta(seconds=draw.choice([0, 0, 30, 60, 960, 20_000, 10**6, 10**9]))
        clips.append((f"s{i % 3}", f"c{i // 2}", "near_misses" if i % 2 else "hits", start - (lasts if i % 5 == 0 else timedelta()), start + lasts))
    clips += [("s", None, "near_misses", clips[0][3], clips[0][3])]
    rows = [(*clip[:3], moment) for clip in clips for moment in clip[3:] * 2]
    found = near_miss_other_footage(spark.createDataFrame(rows, "session_id string, clip_id string, tier string, timestamp timestamp"))
    expected = [
        (*a[:2], *b[:3])
        for a in clips
        for b in clips
        if a[2] == "near_misses" and a[:3] != b[:3] and max(a[3], b[3]) <= min(a[4], b[4])
    ]
    got = [tuple(r)[:5] for r in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and len(set(got)) == len(got) > 100


def test_short_clips_are_compared_with_clips_nearby_only(spark):
    clips = 40_000
    # Every clip lasts 110 seconds and overlaps the next one by 10.
    rows = spark.range(2 * clips).select(
        F.lit("s").alias("session_id"),
        F.floor(F.col("id") / 2).cast("string").alias("clip_id"),
        F.lit("near_misses").alias("tier"),
        F.timestamp_seconds(1_788_220_800 + 100 * F.floor(F.col("id") / 2) + 110 * (F.col("id") % 2)).alias("timestamp"),
    )
    # Comparing all clips with each other takes many minutes, this a few seconds.
    stop = Timer(60, spark.sparkContext.cancelAllJobs)
    stop.start()
    try:
        found = near_miss_other_footage(rows)
        seconds = F.unix_seconds("overlap_end") - F.unix_seconds("overlap_start")
        pairs, shortest, longest = found.select(F.count("*"), F.min(seconds), F.max(seconds)).first()
    finally:
        stop.cancel()
    assert (pairs, shortest, longest) == (2 * (clips - 1), 10, 10)
