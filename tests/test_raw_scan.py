"""Reading few keys from a large table of objects: same bytes, less read. The objects are made up by the test."""

from __future__ import annotations

from datetime import datetime, timezone

from sidecar_lake.schema import RAW_OBJECTS
from sidecar_lake.sources.raw_area import read_clip_bytes

NOW = datetime(2030, 1, 1, tzinfo=timezone.utc)


def test_ranges_of_the_chosen_keys_reach_the_scan(spark, work_dir, capsys):
    rows = [(f"raw/s{s:02d}/hits/c{i:03d}.klv", 2, NOW, b"%02d" % s) for s in range(40) for i in range(50)]
    objects = spark.createDataFrame(rows, RAW_OBJECTS)
    objects.repartitionByRange(40, "key").sortWithinPartitions("key").write.parquet(f"{work_dir}/objects")
    stored = spark.read.parquet(f"{work_dir}/objects")
    for picked in ([], ["raw/s03/hits/c007.klv", "raw/s03/hits/c009.klv", "raw/s31/hits/c000.klv", "raw/s99/hits/gone.klv"], [r[0] for r in rows[::49]]):
        keys = spark.createDataFrame([(key,) for key in [*picked, None]], "key string")
        narrow = read_clip_bytes(stored, keys, few=True)
        expected = sorted((key, "hits", content) for key, _, _, content in rows if key in picked)
        assert sorted(map(tuple, narrow.collect())) == expected
        assert sorted(map(tuple, read_clip_bytes(stored, keys).collect())) == expected
        capsys.readouterr()
        narrow.explain("formatted")
        plan = capsys.readouterr().out
        for key in picked[1:2]:
            assert f"LessThanOrEqual(key,{key})" in plan.partition("PushedFilters: [")[2].partition("\n")[0]


def test_keys_in_very_many_folders_share_one_range(spark):
    from sidecar_lake.sources.raw_area import key_ranges

    keys = spark.createDataFrame([(f"raw/s{i}/hits/c.klv",) for i in range(1, 9)], "key string")
    other = spark.createDataFrame([("raw/s0/hits/c.klv",), ("raw/s5/hits/d.klv",), ("raw/s9/hits/c.klv",)], "key string")
    assert keys.where(key_ranges(keys, most=3)).count() == keys.where(key_ranges(keys)).count() == 8
    assert [r.key for r in other.where(key_ranges(keys, most=3)).collect()] == ["raw/s5/hits/d.klv"]
    assert other.where(key_ranges(keys)).count() == 0
