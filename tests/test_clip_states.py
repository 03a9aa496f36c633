"""The store of clip keys: refreshed piece by piece, in any order, it equals one built anew."""

from __future__ import annotations

import os
import re
import shutil

from pyspark.sql import functions as F

from sidecar_lake.plans import ingest_reports
from sidecar_lake.plans.clip_states import ClipStates, describe
from sidecar_lake.sources import tables

from compare import spark_rows


def test_refreshes_in_any_order_give_the_same_store(spark, small_dir, work_dir):
    whole = spark_rows(ingest_reports.clip_state_store(spark, small_dir))
    lines, failures = tables.manifest_lines(spark, small_dir), tables.quarantine_log(spark, small_dir)
    states = ClipStates(spark, f"{work_dir}/states")
    late = F.pmod(F.xxhash64("manifest"), F.lit(3)) == 0
    odd_run = F.col("run_id") % 2 == 1
    states.refresh(lines.where(~late), failures.where(odd_run))
    states.refresh(lines.where(~late), failures)  # a repeated refresh
    states.compact()
    states.refresh(lines, failures)
    assert spark_rows(describe(states.records())) == whole
    states.compact()
    assert spark_rows(describe(states.records())) == whole
    assert spark.read.parquet(states._version()[0] + "/records").count() == len(whole)
    processed = [(row[0],) for row in whole if row[1]]
    assert processed == spark_rows(ingest_reports.ledger_distinct_keys(spark, small_dir))


def test_a_refresh_interrupted_before_its_end_is_repeated(spark, small_dir, work_dir):
    lines, failures = tables.manifest_lines(spark, small_dir), tables.quarantine_log(spark, small_dir)
    states = ClipStates(spark, f"{work_dir}/states")
    states.refresh(lines, failures)
    once = spark_rows(states.records())
    # As if the records had been stored, but not yet the names of the objects.
    shutil.rmtree(states._version()[0] + "/covered")
    states.refresh(lines, failures)
    assert spark_rows(states.records()) == once


def test_lookups_read_only_the_buckets_of_their_keys(spark, small_dir, work_dir):
    states = ClipStates(spark, f"{work_dir}/states")
    states.refresh(tables.manifest_lines(spark, small_dir), tables.quarantine_log(spark, small_dir))
    keys = states.records().select("key").orderBy("key").limit(2)
    found = states.records(keys)
    assert spark_rows(found.select("key")) == spark_rows(keys)
    plan = found._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan)


def test_only_new_ledger_files_are_read(spark, work_dir):
    ledger = f"{work_dir}/ledger"

    def mark(name: str, *keys: str) -> None:
        os.makedirs(f"{ledger}/{name}")
        with open(f"{ledger}/{name}/part.json", "w") as out:
            out.writelines(f'{{"key": "{key}", "processed_at": "2026-10-01T00:00:00+00:00"}}\n' for key in keys)

    states = ClipStates(spark, f"{work_dir}/states")
    asked = spark.createDataFrame([("a",), ("b",), ("c",), ("x",)], "key string")
    assert states.processed_keys(ledger, asked).count() == 0
    mark("2", "a", "b")
    states.refresh_from_files(ledger)
    # What is covered is not read again: this object could not be parsed now.
    with open(f"{ledger}/2/part.json", "w") as out:
        out.write("broken")
    mark("1", "c")  # a late object with an older name
    assert sorted(r.key for r in states.processed_keys(ledger, asked).collect()) == ["a", "b", "c"]
    states.refresh_from_files(ledger)
    assert sorted(r.key for r in states.processed_keys(ledger, asked).collect()) == ["a", "b", "c"]
