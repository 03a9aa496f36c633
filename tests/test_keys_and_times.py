"""Object keys, ISO capture times and the ledger parser."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sidecar_lake.functions.keys import object_kind
from sidecar_lake.functions.timestamps import iso_to_utc_micros, parse_iso_utc, utc_date
from sidecar_lake.operators import decode
from sidecar_lake.sources import tables
from sidecar_lake.sources.ledger import ledger_keys, parse_ledger
from sidecar_lake.sources.raw_area import all_clip_bytes, parse_clip_keys

from table_folders import data_dir

KEYS = {
    "raw/gate/hits/c7.klv": ("gate", "hits", "c7"),
    "raw/gate/review/c7.klv": ("gate", "review", "c7"),
    "raw/gate lot%+:[é/Near_Misses/c 7.klv": ("gate lot%+:[é", "Near_Misses", "c 7"),
    "inbox/gate/hits/c7.klv": None,
    "raw/gate/hits/c7.ts": None,
    "raw/gate/session_summary.json": None,
    "raw/gate/hits/c7.KLV": None,
    "raw/gate/hits/c7.klv.tmp": None,
    "raw/gate/c7.klv": None,
    "raw/gate/hits/x/c7.klv": None,
    "raw//hits/c7.klv": None,
    "raw/gate/hits/": None,
    "raw/gate/hits/.klv": None,
}


def test_clip_key_parse(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "key string")
    got = {r["key"]: (r["session_id"], r["tier"], r["clip_stem"]) for r in parse_clip_keys(df).collect()}
    assert got == {k: v for k, v in KEYS.items() if v is not None}


def test_custom_prefix_gets_its_slash(spark):
    df = spark.createDataFrame([("inbox/gate/hits/c7.klv",), ("raw/gate/hits/c7.klv",)], "key string")
    assert [r["key"] for r in parse_clip_keys(df, "inbox").collect()] == ["inbox/gate/hits/c7.klv"]


def test_object_kinds(spark):
    keys = {
        "raw/s/hits/c.klv": "sidecar",
        "raw/s/hits/c.ts": "video",
        "raw/s/session_summary.json": "summary",
        "raw/s/hits/": "marker",
        "raw/s/hits/c.KLV": "other",
        "raw//session_summary.json": "other",
    }
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r["key"]: r["kind"] for r in df.select("key", object_kind(F.col("key")).alias("kind")).collect()}
    assert got == keys


TIMES = {
    "2030-03-01T10:00:00.123456": (datetime(2030, 3, 1, 10, 0, 0, 123456), "2030-03-01"),
    "2030-03-01T10:00:00Z": (datetime(2030, 3, 1, 10), "2030-03-01"),
    "2030-03-01T22:30:00-05:00": (datetime(2030, 3, 2, 3, 30), "2030-03-02"),
    "2030-03-01T02:00:00+05:30": (datetime(2030, 2, 28, 20, 30), "2030-02-28"),
    "20300301T100000": (datetime(2030, 3, 1, 10), "2030-03-01"),
    "2030-03-01 10:00": (datetime(2030, 3, 1, 10), "2030-03-01"),
    "2030-03-01": (datetime(2030, 3, 1), "2030-03-01"),
    "2030-03-01T10:00:00.1234567": (datetime(2030, 3, 1, 10, 0, 0, 123456), "2030-03-01"),
    "2030": None,
    "2030-3-1": None,
    "10:00:00": None,
    "03/01/2030 10:00:00": None,
    "2030-02-30T10:00:00": None,
    "2030-03-01T10:00:60": None,
    "2030-03-01T24:00:00": None,
    " 2030-03-01T10:00:00": None,
    "2030-03-01T10:00:00\n": None,
    "2030-03-01t10:00:00": None,
}


def test_timestamps_in_the_jvm(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "text string")
    ts = parse_iso_utc(F.col("text"))
    got = {r["text"]: r for r in df.select("text", ts.alias("ts"), utc_date(ts).alias("d")).collect()}
    for text, expected in TIMES.items():
        row = got[text]
        if expected is None:
            assert row["ts"] is None, text
        else:
            assert row["ts"] == expected[0], text
            assert str(row["d"]) == expected[1], text


def test_timestamps_in_python():
    for text, expected in TIMES.items():
        micros = iso_to_utc_micros(text)
        if expected is None:
            assert micros is None, text
        else:
            want = expected[0].replace(tzinfo=timezone.utc)
            assert micros == int(want.timestamp()) * 1_000_000 + want.microsecond, text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jvm_and_python_parsers_agree_on_all_capture_times(spark, scale):
    """Every timestamp text of the edge table and of all sidecar packets."""
    tables_dir = data_dir(scale)
    edge = tables.edge_detections(spark, tables_dir).select(F.col("timestamp").alias("text"))
    typed = decode.decode_files(all_clip_bytes(tables.raw_objects(spark, tables_dir)))
    packets = typed.select(F.explode("packets").alias("p")).select(
        F.col("p.timestamp").alias("text"), F.col("p.ts_utc").alias("py")
    )
    texts = edge.unionByName(packets.select("text")).where(F.col("text").isNotNull()).distinct()
    jvm = {r["text"]: r["ts"] for r in texts.select("text", parse_iso_utc(F.col("text")).alias("ts")).collect()}
    assert len(jvm) > 100
    for text, ts in jvm.items():
        micros = iso_to_utc_micros(text)
        if ts is None:
            assert micros is None, text
        else:
            exact = int(ts.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000 + ts.microsecond
            assert micros == exact, text
    mismatch = packets.where(F.col("text").isNotNull()).where(
        ~parse_iso_utc(F.col("text")).eqNullSafe(F.col("py"))
    )
    assert mismatch.count() == 0


def _lines(spark, lines):
    rows = [("m1.jsonl", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "manifest string, line_no int, line string")


def test_ledger_lines(spark):
    lines = _lines(
        spark,
        [
            '{"key": "raw/a/hits/1.klv", "processed_at": "2026-10-01T10:00:00.5+00:00"}',
            "",
            "   \t",
            '{"processed_at": "2026-10-01T12:00:00-02:00", "key": "raw\\/a\\/hits\\/\\u00e9.klv", "extra": 1}',
            '{"key": "raw/a/hits/1.klv", "processed_at": "2026-10-02T10:00:00+00:00"}',
        ],
    )
    rows = parse_ledger(lines).orderBy("line_no").collect()
    assert [(r["line_no"], r["key"]) for r in rows] == [
        (1, "raw/a/hits/1.klv"),
        (4, "raw/a/hits/é.klv"),
        (5, "raw/a/hits/1.klv"),
    ]
    assert rows[1]["processed_at"] == datetime(2026, 10, 1, 14)
    assert sorted(r["key"] for r in ledger_keys(lines).collect()) == ["raw/a/hits/1.klv", "raw/a/hits/é.klv"]


# Made-up malformed ledger lines for the test.
@pytest.mark.parametrize("bad", ["not json", '["raw/a.klv"]', '{"key": 5}', '{"processed_at": "x"}'])
def test_malformed_ledger_line_fails_naming_the_object(spark, bad):
    with pytest.raises(PySparkException, match="m1.jsonl"):
        parse_ledger(_lines(spark, ['{"key": "raw/a/hits/1.klv"}', bad])).collect()


def test_last_microsecond_belongs_to_its_day(spark):
    days = ["1969-12-31", "1970-01-01", "2026-12-30", "2400-05-05", "9999-12-31"]
    times = spark.createDataFrame([(d,) for d in days], "day string").select(
        "day", F.expr("cast(concat(day, 'T23:59:59.999999Z') as timestamp)").alias("ts")
    )
    assert [(r["day"], r["d"]) for r in times.select("day", utc_date(F.col("ts")).cast("string").alias("d")).collect()] == [(d, d) for d in days]
