"""Alerts for near misses: either object first, over restarts. The clips are made up by the test."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sidecar_lake.functions import klv
from sidecar_lake.schema import LEDGER_LINES, RAW_OBJECTS
from sidecar_lake.streaming.alerts import ready_near_misses, start_alert_stream

START = datetime(2030, 3, 1, 10, 0, tzinfo=timezone.utc)
CAR_AND_BUS = b"".join(
    klv.encode_packet("s1", "c1", i, f"2030-03-01T10:00:0{5 - i}Z", 7, name, 0.5, 1.0, 2.0, 3.0, 4.0)
    for i, name in enumerate(["car", "bus", "car", "Zug"])
)


def objects(spark, *rows):
    """Objects uploaded one hour after another, given as key, size and content."""
    return spark.createDataFrame([(key, size, START + timedelta(hours=i), data) for i, (key, size, data) in enumerate(rows)], RAW_OBJECTS)


def alerts(frame):
    hours = ((F.unix_seconds("ready_at") - int(START.timestamp())) / 3600).cast("int")
    first = (F.unix_seconds("started_at") - int(START.timestamp())).cast("int")
    return sorted(tuple(r) for r in frame.select("key", "ts_key", hours, first, "detections", "classes").collect())


def test_alerts_come_once_whatever_arrives_first(spark, work_dir):
    area = objects(
        spark,
        ("raw/s1/near_misses/c1.klv", len(CAR_AND_BUS), CAR_AND_BUS),  # 0
        ("raw/s1/near_misses/empty.ts", 0, None),
        ("raw/s1/near_misses/broken.klv", 3, b"\x00\x09\x01"),
        ("raw/s1/near_misses/unread.klv", 99, None),
        ("raw/s1/near_misses/known.klv", len(CAR_AND_BUS), CAR_AND_BUS),
        ("raw/s1/near_misses/alone.klv", 0, b""),  # 5
        ("raw/s1/hits/c1.klv", len(CAR_AND_BUS), CAR_AND_BUS),
        ("raw/s1/Near_Misses/c1.klv", len(CAR_AND_BUS), CAR_AND_BUS),
        ("raw/s1/near_misses/c1.ts", 10, None),
        ("raw/s1/near_misses/empty.klv", 0, None),
        ("raw/s1/near_misses/broken.ts", 10, None),  # 10
        ("raw/s1/near_misses/unread.ts", 10, None),
        ("raw/s1/near_misses/known.ts", 10, None),
        ("raw/s1/hits/c1.ts", 10, None),
        ("raw/s1/Near_Misses/c1.ts", 10, None),
        ("raw/s1/near_misses/c1.ts.tmp", 10, None),  # 15
        ("raw/s1/near_misses/video-only.ts", 10, None),
    )
    near = "raw/s1/near_misses/"
    expected = [
        (near + "broken.klv", near + "broken.ts", 10, None, None, None),
        (near + "c1.klv", near + "c1.ts", 8, 2, 4, ["Zug", "bus", "car"]),
        (near + "empty.klv", near + "empty.ts", 9, None, 0, []),
        (near + "unread.klv", near + "unread.ts", 11, None, None, None),
    ]
    known = spark.createDataFrame([(near + "known.klv",)], "key string")
    assert alerts(ready_near_misses(area, known)) == expected

    landing, table, checkpoint = (os.path.join(work_dir, name) for name in ("landing", "alerts", "checkpoint"))
    line = '{"key": "%s", "processed_at": "2030-03-01T00:00:00+00:00"}'
    ledger = spark.createDataFrame([("m1", 1, line % (near + "known.klv"))], LEDGER_LINES)

    def arrive(part):
        area.where(part).write.mode("append").parquet(landing)
        start_alert_stream(spark, landing, ledger, table, checkpoint).awaitTermination()
        return alerts(spark.read.parquet(table))

    later = F.unix_seconds("modified_at") >= int((START + timedelta(hours=8)).timestamp())
    assert arrive(~later) == []
    # Clips that are processed after the first start still give their alert.
    ledger = ledger.union(spark.createDataFrame([("m2", 1, line % (near + "c1.klv"))], LEDGER_LINES))
    assert arrive(later) == expected
    assert arrive(later) == expected  # uploaded again
