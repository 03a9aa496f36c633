"""The content audit and the firmware report on small rows, and both on the given tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

from sidecar_lake import schema
from sidecar_lake.plans import ingest_reports

from table_folders import data_dir

NOON = datetime(2026, 5, 5, 12, tzinfo=timezone.utc)


def detection(clip: str, track: int, x1: float = 1.0) -> tuple:
    values = {
        "session_id": "s", "clip_id": clip, "tier": "hits", "frame_id": 1, "timestamp": NOON, "track_id": track,
        "class_name": "car", "confidence": 0.5, "x1": x1, "y1": 0.0, "x2": 2.0, "y2": 2.0, "date": date(2026, 5, 5),
    }
    return tuple(values[f.name] for f in schema.DETECTIONS.fields)


def test_firmware_report_covers_every_clip(spark):
    for scale in ("sf0.01", "odd"):
        rows = ingest_reports.firmware_reject_rates(spark, data_dir(scale)).collect()
        assert sum(r.clips for r in rows) == ingest_reports.raw_clip_listing(spark, data_dir(scale)).count()
        assert sum(r.rejected for r in rows) == ingest_reports.rejected_clips(spark, data_dir(scale)).count()


def test_audit_counts_agree(spark):
    for r in ingest_reports.catalog_content_audit(spark, data_dir("sf0.01")).collect():
        assert r.expected_rows - r.missing_rows == r.catalog_rows - r.surplus_rows
        assert r.missing_rows or r.surplus_rows
