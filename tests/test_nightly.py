"""The scheduled run on a small raw area: versions, what readers see, and interrupted runs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from sidecar_lake.plans import sync
from sidecar_lake.plans.nightly import nightly_run
from sidecar_lake.sinks.catalog_versions import CatalogVersions

from test_sync import UPLOAD, clip_bytes, obj, raw_area


def _area(spark, second: bool):
    """Clips of three days; on the second night one is new, one uploaded again, and one has lost its video."""
    later = UPLOAD.replace(year=2100)
    objects = [
        obj("raw/s/hits/old.klv", clip_bytes("s", "old", ["2000-01-01T00:00:00Z"])),
        obj("raw/s/hits/old.ts"),
        obj("raw/s/hits/gone.klv", clip_bytes("s", "gone", ["2030-03-01T10:00:00Z"])),
        obj("raw/s/hits/bad.klv", b"\0"),
    ]
    if not second:
        objects += [obj("raw/s/hits/again.klv", clip_bytes("s", "again", ["2030-03-02T10:00:00Z"] * 2)), obj("raw/s/hits/gone.ts"), obj("raw/s/hits/again.ts")]
    else:
        objects += [
            obj("raw/s/hits/again.klv", clip_bytes("s", "again", ["2030-03-03T10:00:00Z"]), later),
            obj("raw/s/hits/again.ts"),
            obj("raw/s/hits/new.klv", clip_bytes("s", "new", ["2030-03-04T23:59:59Z", "2030-03-05T00:00:00Z"])),
            obj("raw/s/hits/new.ts"),
        ]
    return raw_area(spark, objects)


def _clips(df):
    return sorted((r.clip_id, r.date.isoformat()[5:]) for r in df.collect())


AFTER = [("again", "03-03"), ("new", "03-04"), ("new", "03-05")]


@pytest.mark.parametrize("crash_at", [None, 5, 6])
def test_readers_see_whole_versions(spark, work_dir, monkeypatch, crash_at):
    root, name = f"{work_dir}/catalog", f"night_{work_dir[-6:].lower().replace('-', '_')}.detections"
    sync.run_sync(spark, _area(spark, False), root)
    before = [("again", "03-02"), ("again", "03-02"), ("gone", "03-01")]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    start = date(2001, 1, 1)
    versions, first = nightly_run(spark, _area(spark, False), root, name, start)
    assert (first, versions.latest()) == (0, 3) and _clips(spark.table(name)) == before
    reader = spark.table(name)  # a query planned before the next run

    if crash_at is not None:
        publish = CatalogVersions._publish

        def fail(self, version, run_from):
            if version == crash_at:
                raise InterruptedError
            publish(self, version, run_from)

        with monkeypatch.context() as patch:
            patch.setattr(CatalogVersions, "_publish", fail)
            with pytest.raises(InterruptedError):
                nightly_run(spark, _area(spark, True), root, name, start)
        assert versions.latest() == crash_at - 1
    versions, first = nightly_run(spark, _area(spark, True), root, name, start)
    assert (first, versions.latest()) == (3, 6)
    assert _clips(spark.table(name)) == AFTER
    assert _clips(reader) == _clips(versions.read(3).where(F.year("date") > 2000)) == before
    days = {row.partition[5:] for row in spark.sql(f"SHOW PARTITIONS {versions.table(6)}").collect()}
    assert days == {"2000-01-01", "2030-03-03", "2030-03-04", "2030-03-05"}  # the emptied dates are gone

    changes = {(r.version, r.date.isoformat()): tuple(r)[2:] for r in versions.changes(3, 6).collect()}
    assert changes[3, "2000-01-01"] == (1, 1, 0, 0, False)
    assert changes[4, "2030-03-04"] == (1, 1, 1, 0, True)
    assert changes[5, "2030-03-02"] == (0, 0, 0, 2, False) and (6, "2030-03-02") not in changes
    assert changes[6, "2030-03-01"] == (0, 0, 0, 1, False)
    marked = {r.key.rsplit("/", 1)[1] for r in sync.clip_states(spark, root).processed_keys(f"{root}/_manifest", _area(spark, True).select("key")).collect()}
    assert marked == {"old.klv", "gone.klv", "again.klv", "new.klv"}
