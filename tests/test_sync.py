"""The sync, replacement, cleanup and publishing jobs, end to end on small raw areas.

Every raw area here is built by the test from packets it encodes itself.
"""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sidecar_lake.functions import klv
from sidecar_lake.operators.search import summarize_clips
from sidecar_lake.plans import sync
from sidecar_lake.schema import RAW_OBJECTS
from sidecar_lake.sinks import catalog_table, catalog_writer
from sidecar_lake.sources.catalog import detections_path, open_catalog
from sidecar_lake.streaming.stream_sync import run_stream_until_idle

UPLOAD = datetime(2026, 10, 5, 12, 0, tzinfo=timezone.utc)


def clip_bytes(session, clip, times, cls="car", frame0=0, conf=0.5):
    return b"".join(
        klv.encode_packet(session, clip, frame0 + i, t, 7, cls, conf, 1.0, 2.0, 3.0, 4.0) for i, t in enumerate(times)
    )


def raw_area(spark, objects):
    rows = [(k, len(v) if v is not None else 0, m or UPLOAD, bytearray(v) if v is not None else None) for k, v, m in objects]
    return spark.createDataFrame(rows, RAW_OBJECTS)


def obj(key, data=None, modified=None):
    return (key, data, modified)


def basic_area(spark):
    return raw_area(
        spark,
        [
            obj("raw/s1/hits/c1.klv", clip_bytes("s1", "c1", ["2030-03-01T10:00:00Z", "2030-03-01T10:00:01Z"])),
            obj("raw/s1/near_misses/c2.klv", clip_bytes("s1", "c2", ["2030-03-02T11:00:00Z"], cls="person")),
            obj("raw/s1/hits/c1.ts", None),
            obj("raw/s1/session_summary.json", b"{}"),
        ],
    )


def statuses(result):
    return {r["key"]: (r["status"], r["rows_written"]) for r in result.status.collect()}


def catalog_rows(spark, root):
    return sorted(tuple(r) for r in open_catalog(spark, root).collect())


def test_first_run_then_rerun_adds_nothing(spark, work_dir):
    raw = basic_area(spark)
    first = sync.run_sync(spark, raw, work_dir)
    assert statuses(first) == {
        "raw/s1/hits/c1.klv": ("processed", 2),
        "raw/s1/near_misses/c2.klv": ("processed", 1),
    }
    before = catalog_rows(spark, work_dir)
    assert len(before) == 3
    report = first.report().collect()[0]
    assert (report["listed"], report["processed"], report["already_done"], report["failed"]) == (2, 2, 0, 0)
    assert report["files_written"] >= 2
    second = sync.run_sync(spark, raw, work_dir)
    assert {s for s, _ in statuses(second).values()} == {"already_done"}
    assert second.marked is None
    assert second.report().collect()[0]["files_written"] == 0
    assert catalog_rows(spark, work_dir) == before


def test_only_new_clip_is_processed(spark, work_dir):
    sync.run_sync(spark, basic_area(spark), work_dir)
    more = basic_area(spark).unionByName(
        raw_area(spark, [obj("raw/s2/hits/c9.klv", clip_bytes("s2", "c9", ["2030-03-03T00:00:00"]))])
    )
    got = statuses(sync.run_sync(spark, more, work_dir))
    assert got["raw/s2/hits/c9.klv"] == ("processed", 1)
    assert sum(1 for s, _ in got.values() if s == "already_done") == 2


def test_lost_ledger_replay_adds_no_duplicates(spark, work_dir):
    raw = basic_area(spark)
    sync.run_sync(spark, raw, work_dir)
    before = catalog_rows(spark, work_dir)
    # Simulate a crash between the data write and the ledger mark by syncing
    # into the same catalog with a ledger of its own that is still empty.
    catalog_writer_root = work_dir
    lines = sync.ledger_lines(spark, catalog_writer_root)
    assert lines.count() == 2
    replay_root = os.path.join(work_dir, "replay")
    open_catalog(spark, work_dir).write.partitionBy("date").parquet(detections_path(replay_root))
    replay = sync.run_sync(spark, raw, replay_root)
    assert {v for v in statuses(replay).values()} == {("processed", 0)}
    assert catalog_rows(spark, replay_root) == before


def test_dry_run_writes_nothing(spark, work_dir):
    pending = sync.dry_run(spark, basic_area(spark), work_dir)
    assert sorted(r["key"] for r in pending.collect()) == ["raw/s1/hits/c1.klv", "raw/s1/near_misses/c2.klv"]
    assert not os.path.exists(os.path.join(work_dir, "detections"))
    assert not os.path.exists(os.path.join(work_dir, "_manifest"))


def test_empty_raw_area_does_nothing(spark, work_dir):
    result = sync.run_sync(spark, spark.createDataFrame([], RAW_OBJECTS), work_dir)
    assert result.status.count() == 0
    assert result.marked is None
    assert result.files == []


def test_zero_byte_clip_is_marked_without_rows(spark, work_dir):
    raw = raw_area(spark, [obj("raw/s1/hits/empty.klv", b"")])
    first = sync.run_sync(spark, raw, work_dir)
    assert statuses(first) == {"raw/s1/hits/empty.klv": ("processed", 0)}
    assert [r["key"] for r in first.marked.collect()] == ["raw/s1/hits/empty.klv"]
    assert statuses(sync.run_sync(spark, raw, work_dir)) == {"raw/s1/hits/empty.klv": ("already_done", 0)}


def test_custom_prefix(spark, work_dir):
    raw = raw_area(
        spark,
        [
            obj("inbox/s1/hits/c1.klv", clip_bytes("s1", "c1", ["2030-03-01T10:00:00Z"])),
            obj("raw/s1/hits/c2.klv", clip_bytes("s1", "c2", ["2030-03-01T10:00:00Z"])),
        ],
    )
    result = sync.run_sync(spark, raw, work_dir, prefix="inbox")
    assert statuses(result) == {"inbox/s1/hits/c1.klv": ("processed", 1)}


def test_corrupt_clip_fails_alone_and_is_not_marked(spark, work_dir):
    # A made-up corrupt sidecar: one good packet followed by a stray byte.
    raw = basic_area(spark).unionByName(
        raw_area(spark, [obj("raw/s1/hits/bad.klv", clip_bytes("s1", "b", ["2030-03-01T10:00:00Z"]) + b"\x07")])
    )
    result = sync.run_sync(spark, raw, work_dir)
    got = statuses(result)
    assert got["raw/s1/hits/bad.klv"] == ("failed", 0)
    assert got["raw/s1/hits/c1.klv"] == ("processed", 2)
    assert "raw/s1/hits/bad.klv" not in {r["key"] for r in result.marked.collect()}
    assert [tuple(r) for r in result.rejected.collect()] == [("raw/s1/hits/bad.klv", "truncated_header", 1)]
    quarantined = spark.read.parquet(sync.quarantine_path(work_dir)).collect()
    assert [r["key"] for r in quarantined] == ["raw/s1/hits/bad.klv"]
    assert statuses(sync.run_sync(spark, raw, work_dir))["raw/s1/hits/bad.klv"] == ("failed", 0)


def test_same_ids_in_two_tiers_and_midnight_clip(spark, work_dir):
    raw = raw_area(
        spark,
        [
            obj("raw/s1/hits/c1.klv", clip_bytes("s1", "c1", ["2030-03-01T23:59:59Z", "2030-03-02T00:00:01Z"])),
            obj("raw/s1/near_misses/c1.klv", clip_bytes("s1", "c1", ["2030-03-01T12:00:00Z"])),
        ],
    )
    sync.run_sync(spark, raw, work_dir)
    dates = sorted(d for d in os.listdir(detections_path(work_dir)) if d.startswith("date="))
    assert dates == ["date=2030-03-01", "date=2030-03-02"]
    summaries = {(r["tier"], r["detections"]) for r in summarize_clips(open_catalog(spark, work_dir)).collect()}
    assert summaries == {("hits", 2), ("near_misses", 1)}


def test_replaced_clip_loses_old_rows_and_empty_date(spark, work_dir):
    old = raw_area(
        spark,
        [
            obj("raw/s1/hits/c1.klv", clip_bytes("s1", "c1", ["2030-03-01T10:00:00Z"])),
            obj("raw/s1/hits/c2.klv", clip_bytes("s1", "c2", ["2030-03-02T10:00:00Z"])),
        ],
    )
    sync.run_sync(spark, old, work_dir, processed_at=datetime(2026, 11, 1, tzinfo=timezone.utc))
    table = "lake_test.replaced_" + os.path.basename(work_dir).replace("-", "_")
    catalog_table.register_catalog(spark, work_dir, table)
    new = raw_area(
        spark,
        [
            obj("raw/s1/hits/c1.klv", clip_bytes("s1", "c1", ["2030-03-04T10:00:00Z"] * 2), datetime(2026, 12, 1, tzinfo=timezone.utc)),
            obj("raw/s1/hits/c2.klv", clip_bytes("s1", "c2", ["2030-03-02T10:00:00Z"])),
        ],
    )
    result = sync.replace_changed_clips(spark, new, work_dir)
    assert [r["key"] for r in result.replaced.collect()] == ["raw/s1/hits/c1.klv"]
    rows = open_catalog(spark, work_dir).select("clip_id", F.col("date").cast("string")).collect()
    assert sorted(tuple(r) for r in rows) == [("c1", "2030-03-04"), ("c1", "2030-03-04"), ("c2", "2030-03-02")]
    assert [str(d) for d in result.write.emptied_dates] == ["2030-03-01"]
    for _ in range(2):
        assert catalog_table.register_catalog(spark, work_dir, table).count() == 3
        shown = spark.sql(f"SHOW PARTITIONS {table}").collect()
        assert [r[0] for r in shown] == ["date=2030-03-02", "date=2030-03-04"]
    again = sync.replace_changed_clips(spark, new, work_dir)
    assert again.replaced.count() == 0


def test_backfill_last_key_wins_and_rejects_keep_rows(spark, work_dir):
    raw = raw_area(
        spark,
        [
            obj("raw/s1/hits/a.klv", clip_bytes("s1", "c1", ["2030-03-01T10:00:00Z"])),
            obj("raw/s1/hits/b.klv", clip_bytes("s1", "c1", ["2030-03-01T11:00:00Z"] * 3)),
            obj("raw/s1/hits/c.klv", clip_bytes("s1", "c3", ["2030-03-01T12:00:00Z"])),
        ],
    )
    sync.run_sync(spark, raw, work_dir)
    assert open_catalog(spark, work_dir).count() == 5
    # The third sidecar is made up to be corrupt.
    broken = raw_area(
        spark,
        [
            obj("raw/s1/hits/a.klv", clip_bytes("s1", "c1", ["2030-03-01T10:00:00Z"])),
            obj("raw/s1/hits/b.klv", clip_bytes("s1", "c1", ["2030-03-01T11:00:00Z"] * 3)),
            obj("raw/s1/hits/c.klv", b"\x07"),
        ],
    )
    result = sync.backfill(spark, broken, work_dir, "raw/s1/")
    assert [r["key"] for r in result.rejected.collect()] == ["raw/s1/hits/c.klv"]
    counts = {r["clip_id"]: r["count"] for r in open_catalog(spark, work_dir).groupBy("clip_id").count().collect()}
    assert counts == {"c1": 3, "c3": 1}


def test_orphan_cleanup(spark, work_dir):
    raw = raw_area(
        spark,
        [
            obj("raw/s1/hits/c1.klv", clip_bytes("s1", "c1", ["2030-03-01T10:00:00Z"])),
            obj("raw/s1/hits/c1.ts", None),
            obj("raw/s1/hits/c2.klv", clip_bytes("s1", "c2", ["2030-03-01T11:00:00Z"])),
        ],
    )
    sync.run_sync(spark, raw, work_dir)
    orphans, _ = sync.remove_orphans(spark, raw, work_dir)
    assert [r["clip_id"] for r in orphans.collect()] == ["c2"]
    assert [r["clip_id"] for r in open_catalog(spark, work_dir).collect()] == ["c1"]


def test_compaction_keeps_rows_bit_for_bit(spark, work_dir):
    objects = [
        obj(f"raw/s1/hits/c{i}.klv", clip_bytes("s1", f"c{i}", ["2030-03-01T10:00:00Z"], conf=math.nan if i == 0 else 0.3))
        for i in range(6)
    ]
    raw = raw_area(spark, objects)
    for i in range(6):
        sync.run_sync(spark, raw.where(F.col("key") == f"raw/s1/hits/c{i}.klv"), work_dir)
    day = os.path.join(detections_path(work_dir), "date=2030-03-01")
    files_before = [f for f in os.listdir(day) if f.endswith(".parquet")]
    before = sorted(tuple(r) for r in open_catalog(spark, work_dir).collect())
    write = catalog_writer.compact_dates(spark, work_dir)
    files_after = [f for f in os.listdir(day) if f.endswith(".parquet")]
    after = sorted(tuple(r) for r in open_catalog(spark, work_dir).collect())
    assert len(files_before) == 6 and len(files_after) < len(files_before)
    assert [str(d) for d in write.dates] == ["2030-03-01"]
    assert repr(after) == repr(before)
    assert os.listdir(os.path.join(work_dir, "_rewrites")) == ["notes"]


def test_register_is_idempotent_and_sees_new_dates(spark, work_dir):
    raw = basic_area(spark)
    sync.run_sync(spark, raw.where(F.col("key").contains("c1")), work_dir)
    table = "lake_test.detections_" + os.path.basename(work_dir).replace("-", "_")
    first = catalog_table.register_catalog(spark, work_dir, table).count()
    sync.run_sync(spark, raw, work_dir)
    again = catalog_table.register_catalog(spark, work_dir, table)
    assert (first, again.count()) == (2, 3)
    assert [f.name for f in again.schema.fields][-1] == "date"


def test_register_refuses_unsupported_types(spark, work_dir):
    bad = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("date", T.DateType())])
    with pytest.raises(catalog_table.UnsupportedColumnType):
        catalog_table.register_catalog(spark, work_dir, "lake_test.bad", bad)


def test_stream_restarts_match_the_batch_sync(spark, work_dir):
    objects = [
        obj(f"raw/s{i % 3}/hits/c{i}.klv", clip_bytes(f"s{i % 3}", f"c{i}", [f"2030-03-0{1 + i % 4}T10:00:00Z"] * (i + 1)),
            datetime(2000, 1, 1, tzinfo=timezone.utc) if i == 2 else None)
        for i in range(8)
    ]
    raw = raw_area(spark, objects)
    batch_root = os.path.join(work_dir, "batch")
    stream_root = os.path.join(work_dir, "stream")
    sync.run_sync(spark, raw, batch_root)
    landing = os.path.join(work_dir, "landing")
    checkpoint = os.path.join(work_dir, "checkpoint")
    for i in range(0, 8, 3):
        raw.where(F.col("key").isin([o[0] for o in objects[i : i + 3]])).write.mode("append").parquet(landing)
        run_stream_until_idle(spark, landing, stream_root, checkpoint)
    run_stream_until_idle(spark, landing, stream_root, checkpoint)
    # A capped trigger size works off a backlog in several batches with the same result.
    from sidecar_lake.streaming.stream_sync import start_sync_stream

    capped_root = os.path.join(work_dir, "capped")
    query = start_sync_stream(spark, landing, capped_root, os.path.join(work_dir, "cp2"), max_files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None
    assert catalog_rows(spark, capped_root) == catalog_rows(spark, batch_root)
    assert catalog_rows(spark, stream_root) == catalog_rows(spark, batch_root)
    assert sorted(r["key"] for r in sync.ledger_lines(spark, stream_root).select(F.get_json_object("line", "$.key").alias("key")).collect()) == sorted(o[0] for o in objects)


def test_sync_over_a_file_tree_matches_the_table(spark, work_dir):
    from sidecar_lake.sources.file_tree import FileTree

    # Made-up object tree: odd names, a zero-byte sidecar and a corrupt one.
    objects = [
        obj("raw/gate lot%+:[é/hits/c1.klv", clip_bytes("s1", "c1", ["2030-03-01T10:00:00Z"] * 2)),
        obj("raw/gate lot%+:[é/hits/c1.ts", b"video"),
        obj("raw/s2/near_misses/c2.klv", clip_bytes("s2", "c2", ["2030-03-02T11:00:00Z"])),
        obj("raw/s2/near_misses/empty.klv", b""),
        obj("raw/s2/near_misses/bad.klv", b"\x07"),
        obj("raw/s2/session_summary.json", b"{}"),
        obj("raw/_s3/hits/.c3.klv", clip_bytes("s3", "c3", ["2030-03-03T00:00:00Z"])),
    ]
    tree = os.path.join(work_dir, "area")
    for key, data, _ in objects:
        path = os.path.join(tree, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data or b"")
    area = FileTree(spark, tree)
    listing = {r["key"]: r["size"] for r in area.listing().collect()}
    assert listing == {k: len(v or b"") for k, v, _ in objects}
    by_tree = sync.run_sync(spark, area, os.path.join(work_dir, "from-tree"))
    by_table = sync.run_sync(spark, raw_area(spark, objects), os.path.join(work_dir, "from-table"))
    assert statuses(by_tree) == statuses(by_table)
    assert statuses(by_tree)["raw/s2/near_misses/empty.klv"] == ("processed", 0)
    assert statuses(by_tree)["raw/s2/near_misses/bad.klv"] == ("failed", 0)
    assert catalog_rows(spark, os.path.join(work_dir, "from-tree")) == catalog_rows(spark, os.path.join(work_dir, "from-table"))
    from sidecar_lake.operators import inventory

    for job in (inventory.raw_area_inventory, inventory.unpaired_clip_objects):
        assert sorted(tuple(r) for r in job(area).collect()) == sorted(tuple(r) for r in job(raw_area(spark, objects)).collect())


def test_file_tree_stream_matches_the_batch_sync(spark, work_dir):
    from sidecar_lake.sources.file_tree import FileTree
    from sidecar_lake.streaming.stream_sync import start_file_tree_sync_stream

    tree = os.path.join(work_dir, "area")
    waves = [
        [obj(f"raw/s{i}/hits/c{i}.klv", clip_bytes(f"s{i}", f"c{i}", [f"2030-03-0{1 + i}T10:00:00Z"] * (i + 1))) for i in range(3)],
        [obj("raw/s9/near_misses/late.klv", clip_bytes("s9", "late", ["2000-01-01T00:00:00"]))],
    ]
    checkpoint = os.path.join(work_dir, "checkpoint")
    stream_root = os.path.join(work_dir, "stream")
    for wave in waves:
        for key, data, _ in wave:
            path = os.path.join(tree, key)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as fh:
                fh.write(data)
        # An old modification time must not keep a file out of the stream.
        os.utime(path, (0, 0))
        query = start_file_tree_sync_stream(spark, tree, stream_root, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    batch_root = os.path.join(work_dir, "batch")
    sync.run_sync(spark, FileTree(spark, tree), batch_root)
    assert catalog_rows(spark, stream_root) == catalog_rows(spark, batch_root)
    assert len(catalog_rows(spark, stream_root)) == 1 + 2 + 3 + 1


def test_date_bounds_prune_partitions_and_empty_catalog_fails(spark, work_dir):
    from sidecar_lake.operators.search import clip_search
    from sidecar_lake.sources.catalog import EmptyCatalogError, catalog_scan

    with pytest.raises(EmptyCatalogError):
        catalog_scan(spark, detections_path(work_dir))
    sync.run_sync(spark, basic_area(spark), work_dir)
    found = clip_search(
        open_catalog(spark, work_dir),
        since=datetime(2030, 3, 2, tzinfo=timezone.utc),
        until=datetime(2030, 3, 3, tzinfo=timezone.utc),
    )
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        found.explain()
    plan = text.getvalue()
    assert "PartitionFilters: [isnotnull(date" in plan and "2030-03-02" in plan
    assert [r["clip_id"] for r in found.collect()] == ["c2"]


def test_sync_refreshes_a_published_table(spark, work_dir):
    raw = basic_area(spark)
    table = "lake_test.synced_" + os.path.basename(work_dir).replace("-", "_")
    sync.run_sync(spark, raw.where(F.col("key").contains("c1")), work_dir, table=table)
    assert spark.table(table).count() == 2
    sync.run_sync(spark, raw, work_dir, table=table)
    assert spark.table(table).count() == 3


def test_file_tree_listing_over_many_sessions(spark, work_dir):
    from sidecar_lake.sources.file_tree import FileTree

    tree = os.path.join(work_dir, "many")
    expected = {}
    for s in range(40):
        for name, data in ((f"raw/s{s:02d}/hits/c.klv", b"\x00\x00"), (f"raw/s{s:02d}/hits/c.ts", b""), (f"raw/s{s:02d}/x/y/deep.klv", b"z")):
            path = os.path.join(tree, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as fh:
                fh.write(data)
            expected[name] = len(data)
    with open(os.path.join(tree, "top.txt"), "wb") as fh:
        fh.write(b"abc")
    expected["top.txt"] = 3
    walked = {
        os.path.relpath(os.path.join(d, f), tree): os.path.getsize(os.path.join(d, f))
        for d, _, files in os.walk(tree)
        for f in files
    }
    assert walked == expected
    listing = FileTree(spark, tree).listing()
    assert {r["key"]: r["size"] for r in listing.collect()} == expected
    from sidecar_lake.sources.raw_area import list_clips

    clips = {r["key"] for r in list_clips(FileTree(spark, tree)).collect()}
    assert clips == {k for k in expected if k.endswith("/hits/c.klv")}


def test_unread_clip_fails_unmarked_until_it_can_be_read(spark, work_dir):
    root = f"{work_dir}/catalog"
    key, data = "raw/s1/hits/c1.klv", clip_bytes("s1", "c1", ["2030-03-01T10:00:00Z"])
    unread = spark.createDataFrame([(key, len(data), UPLOAD, None)], RAW_OBJECTS)
    for _ in range(2):
        result = sync.run_sync(spark, unread, root)
        assert statuses(result) == {key: ("failed", 0)}
        assert [tuple(r) for r in result.rejected.collect()] == [(key, "unreadable", None)]
    assert statuses(sync.run_sync(spark, raw_area(spark, [obj(key, data)]), root)) == {key: ("processed", 1)}


def test_missing_file_has_no_content(spark, work_dir):
    from sidecar_lake.sources.file_tree import FileTree

    os.makedirs(f"{work_dir}/raw/s1/hits")
    with open(f"{work_dir}/raw/s1/hits/empty.klv", "wb"):
        pass
    keys = spark.createDataFrame([("raw/s1/hits/empty.klv",), ("raw/s1/hits/gone.klv",)], "key string")
    read = {r["key"]: r["content"] for r in FileTree(spark, f"file://{work_dir}").read(keys).collect()}
    assert read == {"raw/s1/hits/empty.klv": b"", "raw/s1/hits/gone.klv": None}


def test_clip_in_two_sidecars_is_written_alike_in_any_triggers(spark, work_dir):
    day = "2030-03-01T10:00:0"
    first, second = obj("raw/s1/hits/a.klv", clip_bytes("s1", "c1", [day + "0Z"])), obj("raw/s1/hits/b.klv", clip_bytes("s1", "c1", [day + "1Z"] * 2))
    held = obj("raw/s1/hits/d.klv", clip_bytes("s1", "c0", [day + "3Z"]))
    seed = raw_area(spark, [obj("raw/s1/hits/old.klv", clip_bytes("s1", "c0", [day + "2Z"]))])
    batch_root, stream_root = f"{work_dir}/batch", f"{work_dir}/stream"
    for root in (batch_root, stream_root):
        sync.run_sync(spark, seed, root)
    sync.run_sync(spark, raw_area(spark, [first, second, held]), batch_root)
    for arrived in (first, second, held):
        raw_area(spark, [arrived]).write.mode("append").parquet(f"{work_dir}/landing")
        run_stream_until_idle(spark, f"{work_dir}/landing", stream_root, f"{work_dir}/checkpoint")
    assert len(catalog_rows(spark, batch_root)) == 4
    assert catalog_rows(spark, stream_root) == catalog_rows(spark, batch_root)


def test_repeated_trigger_adds_no_rows_twice(spark, work_dir):
    from sidecar_lake.streaming.write_log import WriteLog

    area = [raw_area(spark, [obj(f"raw/s1/hits/{k}.klv", clip_bytes("s1", "c1", ["2030-03-01T10:00:00Z"] * n))]) for k, n in (("a", 1), ("b", 2))]
    root, lost = f"{work_dir}/catalog", f"{work_dir}/lost-ledger"
    for trigger in (0, 1):
        sync.run_sync(spark, area[trigger], root, log=WriteLog(f"{work_dir}/log", trigger))
    rows = catalog_rows(spark, root)
    assert len(rows) == 3
    # The second trigger is repeated as if it had stopped before marking its key.
    open_catalog(spark, root).write.partitionBy("date").parquet(detections_path(lost))
    sync.run_sync(spark, area[1], lost, log=WriteLog(f"{work_dir}/log", 1))
    assert catalog_rows(spark, lost) == rows


def test_interrupted_rewrite_is_completed_by_the_next_write(spark, work_dir, monkeypatch):
    day = "2030-03-01T10:00:00Z"
    area = raw_area(spark, [obj(f"raw/s1/hits/{c}.klv", clip_bytes("s1", c, [day])) for c in ("c1", "c2")])
    sync.run_sync(spark, area, work_dir)
    before = catalog_rows(spark, work_dir)

    def stop(spark, root, *_):
        # The date's old files are gone and the new ones are not there yet.
        empty = open_catalog(spark, root).limit(0).drop("date")
        empty.write.mode("overwrite").parquet(f"{detections_path(root)}/date=2030-03-01")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(catalog_writer, "_put_in_place", stop)
        with pytest.raises(RuntimeError):
            sync.backfill(spark, area, work_dir, "raw/s1/hits/c1")
    assert catalog_rows(spark, work_dir) == []
    sync.run_sync(spark, area, work_dir)
    assert catalog_rows(spark, work_dir) == before
    assert catalog_writer.finish_rewrites(spark, work_dir) == 0
