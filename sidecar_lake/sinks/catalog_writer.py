"""Writes to the date-partitioned detections catalog.

Two write paths keep the catalog free of duplicates without fixed file names:

* ``append_new_rows`` adds rows whose clip-date is not in the catalog yet, so
  replaying a batch after a crash adds nothing.
* ``rewrite_dates`` replaces whole date partitions with their surviving rows
  plus new rows, for clips uploaded again, backfills and removals.

Replacing partitions is not one atomic step. The rows to put in place are stored
and noted in the catalog folder first, and every write begins with
``finish_rewrites``, which completes a replacement that was interrupted. A
catalog therefore takes one writer at a time.

Rows are spread with a rebalance on ``date``: adaptive execution splits a hot
date over several tasks and packs small ones together, so files stay large
and a date holding a third of all rows does not land in one task.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake import schema
from sidecar_lake.schema import CLIP_ID_COLUMNS, DETECTION_COLUMNS
from sidecar_lake.session import stage
from sidecar_lake.sources.catalog import detections_path, read_detections

CLIP_DATE_COLUMNS = [*CLIP_ID_COLUMNS, "date"]
# A note on a replacement of partitions: written when it starts and when it is done.
_NOTE = "id string, dates array<date>, done boolean"


@dataclass
class CatalogWrite:
    """What a write did: the files it added and the dates it touched."""

    files: list[str]
    dates: list[date]
    emptied_dates: list[date]


def _dates(df: DataFrame) -> list[date]:
    """Distinct dates of a frame; bounded by the calendar days it spans."""
    return sorted(r["date"] for r in df.select("date").distinct().collect() if r["date"] is not None)


def _file_list(spark: SparkSession, path: str, dates: list[date]) -> list[str]:
    """Data files under the given date partitions, listed on the driver.

    The listing is limited to the touched partitions through a glob, so it is
    bounded by the files of those dates; no file is opened.
    """
    if not dates:
        return []
    glob = f"{path}/date={{{','.join(d.isoformat() for d in dates)}}}"
    try:
        files = spark.read.schema(schema.DETECTIONS).option("basePath", path).parquet(glob).inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise
    return sorted(files)


def _added_files(spark: SparkSession, path: str, dates: list[date], before: list[str]) -> list[str]:
    known = set(before)
    return [f for f in _file_list(spark, path, dates) if f not in known]


def _rebalanced(rows: DataFrame) -> DataFrame:
    return rows.select(*DETECTION_COLUMNS).hint("rebalance", "date").sortWithinPartitions("date", *CLIP_ID_COLUMNS)


def existing_clip_dates(spark: SparkSession, catalog_root: str, rows: DataFrame, dates: list[date]) -> DataFrame:
    """Clip-dates of ``rows`` that already have rows in the catalog, with their number as ``held``.

    Only the given date partitions are read, and only the identity columns.
    """
    if not dates:
        return spark.createDataFrame([], "session_id string, clip_id string, tier string, date date, held long")
    existing = (
        read_detections(spark, detections_path(catalog_root))
        .where(F.col("date").isin(dates))
        .groupBy(*CLIP_DATE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("held"))
    )
    return existing.join(rows.select(*CLIP_DATE_COLUMNS).distinct(), CLIP_DATE_COLUMNS, "left_semi")


def append_rows(
    spark: SparkSession, catalog_root: str, rows: DataFrame, dates: list[date] | None = None
) -> CatalogWrite:
    """Append rows (13 columns) under their date partitions; report new files.

    ``rows`` must be deterministic (for instance derived from checkpointed
    frames), since it is read for its dates and again for the write; pass
    ``dates`` when they are known to save that pass.
    """
    path = detections_path(catalog_root)
    if dates is None:
        dates = _dates(rows)
    if not dates:
        return CatalogWrite([], [], [])
    before = _file_list(spark, path, dates)
    _rebalanced(rows).write.mode("append").partitionBy("date").parquet(path)
    return CatalogWrite(_added_files(spark, path, dates, before), dates, [])


def append_new_rows(spark: SparkSession, catalog_root: str, rows: DataFrame) -> CatalogWrite:
    """Append only rows whose clip-date has no row in the catalog yet."""
    finish_rewrites(spark, catalog_root)
    rows = stage(rows.select(*DETECTION_COLUMNS), "new-rows")
    dates = _dates(rows)
    present = stage(existing_clip_dates(spark, catalog_root, rows, dates), "present-clip-dates")
    fresh = rows.join(present, CLIP_DATE_COLUMNS, "left_anti").select(*DETECTION_COLUMNS)
    return append_rows(spark, catalog_root, fresh, dates)


def _rewrites_path(catalog_root: str) -> str:
    return f"{catalog_root.rstrip('/')}/_rewrites"


def finish_rewrites(spark: SparkSession, catalog_root: str) -> int:
    """Complete partition replacements that were interrupted; returns how many there were."""
    try:
        notes = spark.read.schema(_NOTE).parquet(f"{_rewrites_path(catalog_root)}/notes")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return 0
    # One row per interrupted run.
    open_notes = notes.groupBy("id").agg(F.max("done").alias("done"), F.first("dates").alias("dates")).where("NOT done").collect()
    for note in open_notes:
        _put_in_place(spark, catalog_root, note["id"], note["dates"])
    return len(open_notes)


def _replace_dates(spark: SparkSession, catalog_root: str, rows: DataFrame, dates: list[date]) -> list[date]:
    """Make ``rows`` the whole content of the given dates; returns the dates left without rows."""
    run = uuid.uuid4().hex
    stored = f"{_rewrites_path(catalog_root)}/rows-{run}"
    rows.select(*DETECTION_COLUMNS).write.mode("errorifexists").parquet(stored)
    _note(spark, catalog_root, run, dates, False)
    emptied = _put_in_place(spark, catalog_root, run, dates)
    # The folder was made above, and its rows are in the catalog now.
    folder = spark._jvm.org.apache.hadoop.fs.Path(stored)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return emptied


def _note(spark: SparkSession, catalog_root: str, run: str, dates: list[date], done: bool) -> None:
    note = spark.createDataFrame([(run, dates, done)], _NOTE).coalesce(1)
    note.write.mode("append").parquet(f"{_rewrites_path(catalog_root)}/notes")


def _put_in_place(spark: SparkSession, catalog_root: str, run: str, dates: list[date]) -> list[date]:
    """Overwrite the dates with the stored rows of a run; can be repeated."""
    path = detections_path(catalog_root)
    rows = read_detections(spark, f"{_rewrites_path(catalog_root)}/rows-{run}")
    emptied = sorted(set(dates) - set(_dates(rows)))
    if len(emptied) < len(dates):
        (
            _rebalanced(rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(path)
        )
    # Without rows, a partitioned write leaves no data file, so readers no longer find the date.
    empty = spark.createDataFrame([], schema.DETECTIONS).drop("date").write.partitionBy("tier").option("partitionOverwriteMode", "static")
    for day in emptied:
        empty.mode("overwrite").parquet(f"{path}/date={day.isoformat()}")
    _note(spark, catalog_root, run, dates, True)
    return emptied


def rewrite_dates(
    spark: SparkSession, catalog_root: str, remove_ids: DataFrame, add_rows: DataFrame
) -> CatalogWrite:
    """Remove every row of the given clips on any date and add new rows.

    Only the affected date partitions are rewritten: those holding a removed
    clip or a new row. Each is replaced by its surviving rows plus the new
    rows, stored first because the job reads the very partitions it
    overwrites. A date left with no rows keeps no data file; registering the
    catalog again drops it from the published table.
    """
    finish_rewrites(spark, catalog_root)
    path = detections_path(catalog_root)
    catalog = read_detections(spark, path)
    ids = stage(remove_ids.select(*CLIP_ID_COLUMNS).distinct(), "removed-clips")
    add = stage(add_rows.select(*DETECTION_COLUMNS), "added-rows")
    touched = catalog.join(ids, CLIP_ID_COLUMNS, "left_semi").select("date").unionByName(add.select("date"))
    dates = _dates(touched)
    if not dates:
        return CatalogWrite([], [], [])
    survivors = catalog.where(F.col("date").isin(dates)).join(ids, CLIP_ID_COLUMNS, "left_anti")
    merged = survivors.select(*DETECTION_COLUMNS).unionByName(add)
    before = _file_list(spark, path, dates)
    emptied = _replace_dates(spark, catalog_root, merged, dates)
    kept = [d for d in dates if d not in emptied]
    return CatalogWrite(_added_files(spark, path, kept, before), dates, emptied)


def compact_dates(spark: SparkSession, catalog_root: str, dates: list[date] | None = None) -> CatalogWrite:
    """Rewrite date partitions into fewer, larger files without changing rows.

    By default every date holding more than one file is compacted.
    """
    finish_rewrites(spark, catalog_root)
    path = detections_path(catalog_root)
    catalog = read_detections(spark, path)
    if dates is None:
        per_date = (
            catalog.select("date", F.col("_metadata.file_path").alias("f"))
            .groupBy("date")
            .agg(F.countDistinct("f").alias("files"))
            .where(F.col("files") > 1)
        )
        dates = _dates(per_date)
    if not dates:
        return CatalogWrite([], [], [])
    before = _file_list(spark, path, dates)
    _replace_dates(spark, catalog_root, catalog.where(F.col("date").isin(dates)), dates)
    return CatalogWrite(_added_files(spark, path, dates, before), dates, [])
