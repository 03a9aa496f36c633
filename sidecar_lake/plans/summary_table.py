"""A stored table of clip summaries that follows the catalog.

The table only grows: a refresh adds a new version of each summary that
changed, and readers take the latest version of each clip. Summaries are always
recomputed from the catalog, never added up, so a refresh that is repeated, also
after a crash, counts no row twice.

A refresh opens only catalog files written since the last one, finds the clips in
them, and reads again just the dates over which these clips extend. It follows
added and replaced rows. Clips removed from the catalog altogether stay in the
table; after a removal, build the table anew at another path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake.operators.search import summarize_clips
from sidecar_lake.schema import CLIP_ID_COLUMNS, CLIP_SUMMARY_COLUMNS, RAW_PREFIX
from sidecar_lake.session import configure, stage
from sidecar_lake.sources.catalog import detections_path, scan_detections

_SPAN = ["first_date", "last_date"]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def _latest(versions: DataFrame) -> DataFrame:
    values = F.struct(*[c for c in versions.columns if c not in (*CLIP_ID_COLUMNS, "version")])
    return versions.groupBy(*CLIP_ID_COLUMNS).agg(F.max_by(values, "version").alias("latest")).select(*CLIP_ID_COLUMNS, "latest.*")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one row per clip; fails when the table was never built."""
    return _latest(spark.read.parquet(f"{path}/summaries")).select(*CLIP_SUMMARY_COLUMNS)


def refresh_summaries(
    spark: SparkSession, catalog_root: str, path: str, overlap_hours: float = 24, prefix: str = RAW_PREFIX
) -> None:
    """Bring the summaries at ``path`` up to date with the catalog, building them on the first call.

    A file can become visible some time after it was written, when its job
    commits. ``overlap_hours`` must exceed the longest such job: files that much
    older than the newest known one are looked at again. An absent catalog
    changes nothing.
    """
    configure(spark)
    catalog = scan_detections(spark, detections_path(catalog_root))
    if catalog is None:
        return
    versions, refreshes = _stored(spark, f"{path}/summaries"), _stored(spark, f"{path}/refreshes")
    written_at = F.col("_metadata.file_modification_time")
    recent = catalog
    if versions is not None and refreshes is not None:
        newest = refreshes.agg(F.max("newest_file_ms")).first()[0]
        recent = catalog.where(written_at >= F.timestamp_millis(F.lit(newest - int(overlap_hours * 3_600_000))))
    touched = stage(
        recent.groupBy(*CLIP_ID_COLUMNS).agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.max(F.unix_millis(written_at)).alias("file_ms")
        ),
        "touched-clips",
    )
    newest = touched.agg(F.max("file_ms")).first()[0]
    if newest is None:
        return

    spans, version = touched.select(*CLIP_ID_COLUMNS, *_SPAN), 1
    if versions is not None:
        known = stage(_latest(versions.join(touched, CLIP_ID_COLUMNS, "left_semi")), "known-summaries")
        spans = spans.union(known.select(*CLIP_ID_COLUMNS, *_SPAN))
        version += versions.agg(F.max("version")).first()[0] or 0
    spans = spans.groupBy(*CLIP_ID_COLUMNS).agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    if recent is not catalog:
        # One entry per calendar day at most.
        days = spans.select(F.explode(F.sequence(*_SPAN)).alias("day")).distinct().collect()
        catalog = catalog.where(F.col("date").isin([r["day"] for r in days])).join(touched, CLIP_ID_COLUMNS, "left_semi")
    summaries = summarize_clips(catalog, prefix).join(spans, CLIP_ID_COLUMNS).select(*CLIP_SUMMARY_COLUMNS, *_SPAN)
    if versions is not None:
        summaries = summaries.subtract(known.select(*summaries.columns))
    summaries = stage(summaries.withColumn("version", F.lit(version).cast("long")), "changed-summaries")
    if versions is None or not summaries.isEmpty():
        summaries.write.mode("append").parquet(f"{path}/summaries")
    # Recorded last: a refresh stopped before this looks at the same files again.
    spark.range(1).select(F.lit(newest).cast("long").alias("newest_file_ms")).write.mode("append").parquet(f"{path}/refreshes")
