"""The scheduled run: new clips in, uploaded-again clips replaced, rows of deleted clips out.

Each of the three steps publishes a version of the catalog, then marks its
keys in the ledger. Readers of the published view see one whole version at any
time. A run that was interrupted is completed by the next one: steps whose
version is published only repeat their marks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake.functions.keys import video_key
from sidecar_lake.operators import decode
from sidecar_lake.plans import sync
from sidecar_lake.schema import CLIP_ID_COLUMNS, DETECTION_COLUMNS, RAW_PREFIX
from sidecar_lake.session import configure, stage
from sidecar_lake.sinks import ledger_writer
from sidecar_lake.sinks.catalog_versions import CatalogVersions
from sidecar_lake.sinks.catalog_writer import CLIP_DATE_COLUMNS
from sidecar_lake.sinks.quarantine import add_rejections
from sidecar_lake.sources.catalog import ledger_path
from sidecar_lake.sources.raw_area import metadata


def _dates(*frames: DataFrame) -> list[date]:
    """Distinct dates of the frames; bounded by the calendar days they span."""
    return sorted({row.date for frame in frames for row in frame.select("date").distinct().collect()})


def _without(current: DataFrame, clips: DataFrame, added: DataFrame | None = None) -> tuple[DataFrame, list[date]]:
    """Rows of all dates that change when ``clips`` lose their rows and ``added`` ones come in, and those dates."""
    gone = current.join(clips, CLIP_ID_COLUMNS, "left_semi")
    dates = _dates(gone) if added is None else _dates(gone, added)
    left = current.where(F.col("date").isin(dates)).join(clips, CLIP_ID_COLUMNS, "left_anti").select(*DETECTION_COLUMNS)
    return (left if added is None else left.union(added.select(*DETECTION_COLUMNS))), dates


def nightly_run(
    spark: SparkSession, raw_objects: DataFrame, catalog_root: str, name: str, start: date | None = None, prefix: str = RAW_PREFIX
) -> tuple[CatalogVersions, int]:
    """Bring the published catalog up to date; returns its versions and the one the run started from.

    The run adds three versions: with the pending clips, with clips replaced
    whose sidecar was uploaded again after it was processed, and without clips
    whose video is gone. Rejected sidecars go to the quarantine table and stay
    unmarked. ``name`` is the published view, ``start`` its first date.
    """
    configure(spark)
    versions = CatalogVersions(spark, catalog_root, name, start)
    first = versions.begin_run()
    changed = stage(sync.changed_keys(raw_objects, sync.ledger_lines(spark, catalog_root), prefix).select("key"), "changed-keys")

    sync.clip_states(spark, catalog_root).refresh_from_files(ledger_path(catalog_root))
    pending = stage(sync.listed_clips(spark, raw_objects, catalog_root, prefix).where("NOT done").select("key"), "pending-keys")
    typed = sync.decode_pending(raw_objects, pending, prefix)
    current, rows = versions.read(first), decode.detection_rows(typed)
    present = current.where(F.col("date").isin(_dates(rows))).select(*CLIP_DATE_COLUMNS).distinct()
    fresh = stage(rows.join(present, CLIP_DATE_COLUMNS, "left_anti").select(*DETECTION_COLUMNS), "new-rows")
    dates = _dates(fresh)
    versions.commit(first + 1, current.where(F.col("date").isin(dates)).union(fresh), dates, first)
    _settle(spark, catalog_root, typed, F.lit(True))

    typed = sync.decode_pending(raw_objects, changed, prefix)
    rows = stage(sync.choose_latest_key(decode.detection_rows(typed, keep=("key",))), "replacement-rows")
    merged, dates = _without(versions.read(first + 1), rows.select(*CLIP_ID_COLUMNS).distinct(), rows)
    versions.commit(first + 2, merged, dates, first)
    _settle(spark, catalog_root, typed, F.size("packets") > 0)

    current = versions.read(first + 2)
    videos = metadata(raw_objects).select(F.col("key").alias("ts_key"))
    clips = current.select(*CLIP_ID_COLUMNS).distinct()
    keyed = clips.withColumn("ts_key", video_key(F.col("session_id"), F.col("tier"), F.col("clip_id"), prefix))
    orphans = stage(keyed.join(videos, "ts_key", "left_anti").select(*CLIP_ID_COLUMNS), "orphans")
    merged, dates = _without(current, orphans)
    versions.commit(first + 3, merged, dates, first)
    versions.end_run()
    return versions, first


def _settle(spark: SparkSession, catalog_root: str, typed: DataFrame, to_mark) -> None:
    """Set rejected sidecars aside and mark the accepted ones, whose rows are visible by now."""
    add_rejections(spark, sync.quarantine_path(catalog_root), decode.rejected_files(typed))
    ledger_writer.append_keys(catalog_root, typed.where(F.col("problem").isNull() & to_mark).select("key"))
