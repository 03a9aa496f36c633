"""Clip search over the detections catalog.

Every search is the same plan: prune and filter detection rows at the scan,
roll the kept rows up to one summary per clip, then sort newest first.
Filters run before the roll-up, so a class filter narrows the counts and the
class list, and a time bound can cut a clip and move its start.

The roll-up groups by (session_id, clip_id, tier), so it shuffles once on the
clip identity with a partial aggregate on the map side; a hot session does not
make a hot key because its clips are separate groups.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidecar_lake.functions.keys import video_key
from sidecar_lake.schema import CLIP_ID_COLUMNS, CLIP_SUMMARY_COLUMNS, NEAR_MISSES, RAW_PREFIX


def as_utc(moment: datetime) -> datetime:
    """An aware UTC datetime; naive values are taken to be UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def time_range_filter(since: datetime | None = None, until: datetime | None = None) -> Column:
    """Half-open ``since <= timestamp < until`` plus the matching date bounds.

    The date bounds are redundant for the result but let Spark prune date
    partitions, which it does not infer from a bound on ``timestamp``.
    """
    cond = F.lit(True)
    if since is not None:
        since = as_utc(since)
        cond = cond & (F.col("timestamp") >= F.lit(since)) & (F.col("date") >= F.lit(since.date()))
    if until is not None:
        until = as_utc(until)
        cond = cond & (F.col("timestamp") < F.lit(until)) & (F.col("date") <= F.lit(until.date()))
    return cond


def detection_filter(
    tier: str | None = None,
    class_name: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> Column:
    """Exact tier and class matches and a half-open time range, combined with AND."""
    cond = time_range_filter(since, until)
    if tier is not None:
        cond = cond & (F.col("tier") == F.lit(tier))
    if class_name is not None:
        cond = cond & (F.col("class_name") == F.lit(class_name))
    return cond


def summarize_clips(detections: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """One row per clip: first and last time, rows, peak confidence, classes, video key.

    ``max`` orders NaN above every number, so a NaN confidence is the peak.
    Classes are distinct and sorted by code point, case-sensitive.
    """
    return (
        detections.groupBy(*CLIP_ID_COLUMNS)
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count(F.lit(1)).alias("detections"),
            F.max("confidence").alias("peak_confidence"),
            F.sort_array(F.collect_set("class_name")).alias("classes"),
        )
        .withColumn("ts_key", video_key(F.col("session_id"), F.col("tier"), F.col("clip_id"), prefix))
        .select(*CLIP_SUMMARY_COLUMNS)
    )


def newest_first(summaries: DataFrame) -> DataFrame:
    """Order summaries by start time descending; the clip identity breaks ties."""
    return summaries.orderBy(F.col("started_at").desc(), *[F.col(c).asc() for c in CLIP_ID_COLUMNS])


def clip_search(
    detections: DataFrame,
    tier: str | None = None,
    class_name: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Clip summaries over the rows that pass every given filter, newest first."""
    kept = detections.where(detection_filter(tier, class_name, since, until))
    return newest_first(summarize_clips(kept, prefix))


def clips_recent(
    detections: DataFrame,
    days: float,
    as_of: datetime | None = None,
    tier: str | None = None,
    class_name: str | None = None,
    prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Clips of the last ``days`` x 24 hours before ``as_of`` (default: now).

    There is no upper bound, so rows stamped after ``as_of`` are kept.
    """
    as_of = as_utc(as_of or datetime.now(timezone.utc))
    return clip_search(detections, tier, class_name, since=as_of - timedelta(days=days), prefix=prefix)


def near_miss_clips(
    detections: DataFrame, days: float = 7, as_of: datetime | None = None, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Near-miss clips with detections in the rolling last ``days`` days, newest first."""
    return clips_recent(detections, days, as_of, tier=NEAR_MISSES, prefix=prefix)


def near_miss_by_date(detections: DataFrame, days: int = 7, as_of: datetime | None = None) -> DataFrame:
    """Near misses since midnight ``days`` calendar days before ``as_of``.

    Per (session_id, clip_id), the tier not grouped: rows, peak confidence and
    first time, newest first. The bound is on the date partition column, so it
    prunes partitions directly.
    """
    as_of = as_utc(as_of or datetime.now(timezone.utc))
    first_date = as_of.date() - timedelta(days=days)
    return (
        detections.where((F.col("tier") == NEAR_MISSES) & (F.col("date") >= F.lit(first_date)))
        .groupBy("session_id", "clip_id")
        .agg(
            F.count(F.lit(1)).alias("detections"),
            F.max("confidence").alias("peak_confidence"),
            F.min("timestamp").alias("started_at"),
        )
        .orderBy(F.col("started_at").desc(), "session_id", "clip_id")
    )


def clips_newest_first(detections: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """All clip summaries with an explicit 1-based position, newest first.

    The position comes from a global sort (range partitioning on the sort key)
    and per-partition offsets, not from an unpartitioned window, so no single
    task has to hold every clip. The sorted rows are checkpointed (kept in
    sort order, unlike a re-read Parquet table) so the counting pass and the
    numbering pass see the same partitions; persisting first lets the
    checkpoint reuse the sort instead of recomputing it.
    """
    ordered = checkpoint_sorted(newest_first(summarize_clips(detections, prefix)))
    return number_in_order(ordered, "position").select("position", *CLIP_SUMMARY_COLUMNS)


def checkpoint_sorted(ordered: DataFrame) -> DataFrame:
    """A reliable checkpoint of a sorted frame that keeps its partition order.

    The frame is cached while the checkpoint is written, so the sort runs
    once, and the cache is released as soon as the checkpoint exists.
    """
    ordered = ordered.persist()
    try:
        return ordered.checkpoint(eager=True)
    finally:
        ordered.unpersist()


def number_in_order(ordered: DataFrame, name: str) -> DataFrame:
    """Add a 1-based BIGINT row number in a materialized frame's order.

    Rows keep their partition order after a global sort, so a row's number is
    its index within its partition plus the sizes of all partitions before it.
    The offsets table has one row per partition and is broadcast.
    """
    with_id = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    sizes = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_part", "_first", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    numbered = with_id.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long")
    )
    # The broadcast join keeps the sorted partitions in place, so ordering
    # within each partition restores the global order without a shuffle.
    return numbered.select(name, *ordered.columns).sortWithinPartitions(name)


def clip_video_keys(detections: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """One row per clip with the object key of its video."""
    return (
        detections.select(*CLIP_ID_COLUMNS)
        .distinct()
        .withColumn("ts_key", video_key(F.col("session_id"), F.col("tier"), F.col("clip_id"), prefix))
    )


def clip_detections(detections: DataFrame, session_id: str, clip_id: str) -> DataFrame:
    """Every row of one clip, in any tier, in frame order with a 1-based ``seq``.

    The rows are globally sorted and numbered per partition (see
    ``number_in_order``), so even a clip with a very large share of all rows
    is never gathered into one task. Floats sort NaN last, as Spark orders
    NaN above every number.
    """
    order = ["tier", "frame_id", "track_id", "timestamp", "class_name", "confidence", "x1", "y1", "x2", "y2"]
    kept = detections.where((F.col("session_id") == session_id) & (F.col("clip_id") == clip_id))
    ordered = checkpoint_sorted(kept.orderBy(*[F.col(c).asc() for c in order]))
    return number_in_order(ordered, "seq")


def class_counts(detections: DataFrame) -> DataFrame:
    """Detections per class, most frequent first; ties by class name."""
    return (
        detections.groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("detections"))
        .orderBy(F.col("detections").desc(), F.col("class_name").asc())
    )


def class_tier_counts(detections: DataFrame) -> DataFrame:
    """Detections per class and tier, by class, then most frequent first."""
    return (
        detections.groupBy("class_name", "tier")
        .agg(F.count(F.lit(1)).alias("detections"))
        .orderBy(F.col("class_name").asc(), F.col("detections").desc(), F.col("tier").asc())
    )


def catalog_sample(detections: DataFrame, n: int = 100) -> DataFrame:
    """A small sample of unchanged catalog rows for inspection (at most ``n``)."""
    return detections.limit(n)
