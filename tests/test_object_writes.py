"""Sidecar objects and the quarantine table, read back after the jobs that write them."""

from __future__ import annotations

from pathlib import Path

from sidecar_lake.plans import ingest_reports
from sidecar_lake.sinks.quarantine import add_rejections
from sidecar_lake.sources.file_tree import FileTree


def test_encoded_sidecars_lie_under_their_keys(spark, small_dir, work_dir):
    blobs = {r.key: bytes(r.content) for r in ingest_reports.klv_encode(spark, small_dir, raw_area=work_dir).collect()}
    assert blobs
    tree = FileTree(spark, work_dir)
    stored = {r.key: bytes(r.content) for r in tree.read(tree.listing()).collect()}
    assert stored == blobs


def test_each_rejection_is_stored_once(spark, small_dir, work_dir):
    path = f"{work_dir}/quarantine"
    rejected = ingest_reports.clip_error_quarantine(spark, small_dir, quarantine=path)
    assert rejected.count() > 0
    ingest_reports.clip_error_quarantine(spark, small_dir, quarantine=path)
    more = spark.createDataFrame([("k", "unreadable", None)] * 2, "key string, error string, packet_no int")
    add_rejections(spark, path, more)
    add_rejections(spark, path, more)
    expected = rejected.collect() + more.distinct().collect()
    assert sorted(map(repr, map(tuple, spark.read.parquet(path).collect()))) == sorted(map(repr, map(tuple, expected)))
