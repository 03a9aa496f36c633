"""Report jobs against their reference SQL, and the ordering they promise."""

from __future__ import annotations

import pytest

from sidecar_lake.plans import ingest_reports, reference_sql, reports

from compare import assert_same_rows, duck
from table_folders import data_dir

SCALES = ["sf0.001", "sf0.01"]


def job_named(name):
    """The tables-folder job of a query name."""
    return getattr(reports, name, None) or getattr(ingest_reports, name)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql.names())
def test_report_matches_reference_sql(spark, name, scale):
    tables_dir = data_dir(scale)
    job = job_named(name)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), reference_sql.load(name))


def test_odd_tables_match_reference_sql(spark):
    tables_dir = data_dir("odd")
    con = duck(tables_dir)
    for name in reference_sql.names():
        assert_same_rows(job_named(name)(spark, tables_dir), con, reference_sql.load(name))


def test_newest_first_order_and_positions(spark, small_dir):
    rows = reports.clips_newest_first(spark, small_dir).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.started_at.timestamp(), r.session_id, r.clip_id, r.tier) for r in rows]
    assert keys == sorted(keys)


def test_search_results_are_newest_first(spark):
    rows = reports.near_miss_clips(spark, data_dir("sf0.1")).collect()
    assert rows, "the flagship window holds near misses at this scale"
    starts = [r.started_at for r in rows]
    assert starts == sorted(starts, reverse=True)
