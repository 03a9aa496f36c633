"""Queries without reference SQL: round trips, brute-force checks and tolerances."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sidecar_lake.functions import klv
from sidecar_lake.operators import decode, rollups
from sidecar_lake.plans import ingest_reports, reports, sync
from sidecar_lake.schema import DETECTION_COLUMNS, RAW_OBJECTS
from sidecar_lake.sources import tables

from table_folders import data_dir


def _multiset(rows):
    return Counter(repr(tuple(r)) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_to_klv_decodes_back_to_the_catalog(spark, scale):
    tables_dir = data_dir(scale)
    blobs = ingest_reports.catalog_to_klv(spark, tables_dir)
    files = blobs.select("key", "tier", "content")
    back = decode.detection_rows(decode.decode_files(files))
    catalog = tables.detections(spark, tables_dir)
    encoded_ids = blobs.select("session_id", "clip_id", "tier")
    expected = catalog.join(encoded_ids, ["session_id", "clip_id", "tier"], "left_semi")
    # The export keeps float bits; compare floats through their text so NaN equals NaN.
    norm = [F.col(c).cast("string").alias(c) for c in DETECTION_COLUMNS]
    assert _multiset(back.select(*norm).collect()) == _multiset(expected.select(*norm).collect())
    refused = catalog.join(encoded_ids, ["session_id", "clip_id", "tier"], "left_anti")
    assert refused.where((F.col("frame_id") >= 0) & (F.col("track_id") >= 0)).where(
        (F.octet_length("class_name") <= 255) & (F.octet_length("session_id") <= 255) & (F.octet_length("clip_id") <= 255)
    ).select("session_id", "clip_id", "tier").distinct().join(
        refused.where((F.col("frame_id") < 0) | (F.octet_length("class_name") > 255) | (F.octet_length("session_id") > 255)).select("session_id", "clip_id", "tier").distinct(),
        ["session_id", "clip_id", "tier"],
        "left_anti",
    ).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_klv_encode_blobs_hold_the_edge_rows_in_order(spark, scale):
    tables_dir = data_dir(scale)
    blobs = {(r["session_id"], r["clip_id"], r["tier"]): r for r in ingest_reports.klv_encode(spark, tables_dir).collect()}
    refused = {(r["session_id"], r["clip_id"], r["tier"]) for r in ingest_reports.klv_encode_refusals(spark, tables_dir).collect()}
    edge = tables.edge_detections(spark, tables_dir).collect()
    by_clip: dict = {}
    for r in edge:
        by_clip.setdefault((r["session_id"], r["clip_id"], r["tier"]), []).append(r)
    assert set(blobs) | refused == set(by_clip)
    assert not set(blobs) & refused
    for ident, row in blobs.items():
        rows = by_clip[ident]
        expected = sorted(
            (r["frame_id"], r["track_id"], klv.encode_packet(r["session_id"], r["clip_id"], r["frame_id"], r["timestamp"],
                                                            r["track_id"], r["class_name"], r["confidence"], *r["bbox"]))
            for r in rows
        )
        assert row["packets"] == len(rows)
        assert bytes(row["content"]) == b"".join(p for _, _, p in expected)
        assert row["key"] == f"raw/{ident[0]}/{ident[2]}/{ident[1]}.klv"


def test_approx_quantiles_within_rank_tolerance(spark):
    tables_dir = data_dir("sf0.01")
    got = {r["class_name"]: r for r in reports.approx_confidence_quantiles_by_class(spark, tables_dir).collect()}
    values: dict = {}
    for r in tables.detections(spark, tables_dir).select("class_name", "confidence").collect():
        if r["confidence"] == r["confidence"]:
            values.setdefault(r["class_name"], []).append(r["confidence"])
    assert set(got) == set(values)
    for cls, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cls]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cls][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (cls, col)
            tol = 0.01 * n + 1
            assert any(abs(rank - q * n) <= tol for rank in ranks), (cls, col, ranks, q * n)


def test_approx_distinct_tracks_within_tolerance(spark):
    tables_dir = data_dir("sf0.1")
    got = {r["date"]: r for r in reports.approx_distinct_tracks_by_date(spark, tables_dir).collect()}
    det = tables.detections(spark, tables_dir)
    exact = det.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("session_id", "clip_id", "tier", "track_id").alias("tracks"),
    )
    for r in exact.collect():
        g = got[r["date"]]
        assert g["rows"] == r["rows"]
        if r["tracks"] < 100:
            assert g["tracks"] == r["tracks"]
        else:
            assert abs(g["tracks"] - r["tracks"]) <= 0.05 * r["tracks"]


def test_ledger_compaction_keeps_key_set_and_first_time(spark, work_dir):
    raw = spark.createDataFrame(
        [("raw/s/hits/a.klv", 0, datetime(2026, 10, 1, tzinfo=timezone.utc), bytearray(b""))], RAW_OBJECTS
    )
    sync.run_sync(spark, raw, work_dir, processed_at=datetime(2026, 10, 2, tzinfo=timezone.utc))
    from sidecar_lake.sinks import ledger_writer

    ledger_writer.append_keys(work_dir, raw.select("key"), datetime(2026, 10, 3, tzinfo=timezone.utc))
    before = sorted(r["key"] for r in sync.ledger_lines(spark, work_dir).select(F.get_json_object("line", "$.key").alias("key")).collect())
    records, replaced = sync.compact_ledger(spark, work_dir)
    assert [(r["key"], r["processed_at"]) for r in records.collect()] == [("raw/s/hits/a.klv", datetime(2026, 10, 2))]
    assert replaced.count() == 2
    from sidecar_lake.sources.ledger import ledger_keys

    after = sorted(r["key"] for r in ledger_keys(sync.ledger_lines(spark, work_dir)).collect())
    assert after == sorted(set(before))


def test_session_gaps_across_partitions(spark):
    """One session spread over many sorted partitions still chains its clips."""
    from datetime import timedelta

    from sidecar_lake.schema import DETECTIONS

    base = datetime(2030, 3, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(60):
        session = "hot" if i % 6 else f"s{i}"
        start = base + timedelta(minutes=7 * i + (i % 5))
        for k in range(2):
            ts = start + timedelta(seconds=30 * k)
            rows.append((session, f"c{i}", "hits", k, ts.replace(tzinfo=None), 1, "car", 0.5, 0.0, 0.0, 1.0, 1.0, ts.date()))
    det = spark.createDataFrame(rows, DETECTIONS)
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["session_id"]: r for r in rollups.session_gap_report(det).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    clips: dict = {}
    for session, clip, *_rest in rows:
        ts = _rest[2]
        lo, hi = clips.get((session, clip), (ts, ts))
        clips[(session, clip)] = (min(lo, ts), max(hi, ts))
    by_session: dict = {}
    for (session, clip), (lo, hi) in sorted(clips.items(), key=lambda kv: (kv[0][0], kv[1][0], kv[1][1], kv[0][1])):
        by_session.setdefault(session, []).append((lo, hi))
    for session, spans in by_session.items():
        gaps = [(spans[i][0] - spans[i - 1][1]).total_seconds() for i in range(1, len(spans))]
        row = got[session]
        assert row["clips"] == len(spans)
        assert row["largest_gap_seconds"] == (max(gaps) if gaps else None)
