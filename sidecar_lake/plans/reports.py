"""Search and report jobs over a tables folder.

Each job takes a session and the folder holding the lake's tables, reads what
it needs and returns a lazy DataFrame. Parameters default to the values of the
standard reports: a week-long window ending at ``REPORT_AS_OF`` and the usual
thresholds; pass other values for live runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sidecar_lake.operators import near_misses, quality, rollups, search
from sidecar_lake.schema import HITS, NEAR_MISSES, RAW_PREFIX
from sidecar_lake.sources import tables
from sidecar_lake.sources.catalog import require_rows

# Reference time of the standard reporting window.
REPORT_AS_OF = datetime(2026, 12, 30, 18, 0, 0, tzinfo=timezone.utc)
# The long-running dock session whose clips the standard drill-down opens.
DRILL_DOWN_SESSION = "dock-03_20260901T000000"
DRILL_DOWN_CLIP = "clip_0001"


def _detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.detections(spark, tables_dir)


def near_miss_clips(
    spark: SparkSession, tables_dir: str, days: float = 7, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Near-miss clips of the rolling last ``days`` days, newest first."""
    return search.near_miss_clips(_detections(spark, tables_dir), days=days, as_of=as_of)


def clip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per clip over the whole catalog."""
    return search.summarize_clips(_detections(spark, tables_dir))


def clip_search(
    spark: SparkSession,
    tables_dir: str,
    tier: str | None = NEAR_MISSES,
    class_name: str | None = "person",
    since: datetime | None = datetime(2026, 12, 1, tzinfo=timezone.utc),
    until: datetime | None = datetime(2026, 12, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Clip summaries filtered by tier, class and a half-open time range."""
    return search.clip_search(_detections(spark, tables_dir), tier, class_name, since, until)


def clips_by_tier(spark: SparkSession, tables_dir: str, tier: str = HITS) -> DataFrame:
    """Clip summaries of one tier."""
    return search.clip_search(_detections(spark, tables_dir), tier=tier)


def clips_by_class(spark: SparkSession, tables_dir: str, class_name: str = "car") -> DataFrame:
    """Clip summaries over the rows of one class."""
    return search.clip_search(_detections(spark, tables_dir), class_name=class_name)


def clips_in_range(
    spark: SparkSession,
    tables_dir: str,
    since: datetime = datetime(2026, 11, 1, tzinfo=timezone.utc),
    until: datetime = datetime(2026, 11, 8, tzinfo=timezone.utc),
) -> DataFrame:
    """Clip summaries over rows with ``since <= timestamp < until``."""
    return search.clip_search(_detections(spark, tables_dir), since=since, until=until)


def clips_recent(
    spark: SparkSession,
    tables_dir: str,
    days: float = 3,
    as_of: datetime = REPORT_AS_OF,
    class_name: str | None = "person",
    tier: str | None = None,
) -> DataFrame:
    """Clip summaries of the last ``days`` x 24 hours, narrowed by class or tier."""
    return search.clips_recent(_detections(spark, tables_dir), days, as_of, tier=tier, class_name=class_name)


def clips_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All clip summaries with their position, newest first."""
    return search.clips_newest_first(_detections(spark, tables_dir))


def clip_video_key(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Every catalog clip with the object key of its video."""
    return search.clip_video_keys(_detections(spark, tables_dir), prefix)


def near_miss_by_date(
    spark: SparkSession, tables_dir: str, days: int = 7, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Near-miss clips since midnight ``days`` calendar days ago."""
    return search.near_miss_by_date(_detections(spark, tables_dir), days, as_of)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per class, most frequent first."""
    return search.class_counts(_detections(spark, tables_dir))


def class_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per class and tier."""
    return search.class_tier_counts(_detections(spark, tables_dir))


def clip_detections(
    spark: SparkSession,
    tables_dir: str,
    session_id: str = DRILL_DOWN_SESSION,
    clip_id: str = DRILL_DOWN_CLIP,
) -> DataFrame:
    """Every row of one clip in frame order, to overlay boxes on its video."""
    return search.clip_detections(_detections(spark, tables_dir), session_id, clip_id)


def catalog_sample(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """A small sample of unchanged catalog rows."""
    return search.catalog_sample(_detections(spark, tables_dir), n)


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as the ``detections`` view; an empty catalog is an error."""
    df = require_rows(_detections(spark, tables_dir))
    df.createOrReplaceTempView("detections")
    return df


def adhoc_sql(
    spark: SparkSession,
    tables_dir: str,
    sql: str = (
        "SELECT tier, class_name, count(*) AS detections, max(confidence) AS peak_confidence "
        "FROM detections WHERE timestamp >= :since GROUP BY tier, class_name"
    ),
    args: dict | None = None,
) -> DataFrame:
    """Run SQL text with bound named parameters over the ``detections`` view."""
    catalog_scan(spark, tables_dir)
    if args is None:
        args = {"since": datetime(2026, 12, 1, tzinfo=timezone.utc)}
    return spark.sql(sql, args=args)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture session: clips, near misses, rows, time span and classes."""
    return rollups.session_summary(_detections(spark, tables_dir))


def top_sessions_by_near_misses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The sessions with the most near-miss clips."""
    return rollups.top_sessions_by_near_misses(_detections(spark, tables_dir), k)


def track_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked object: frame and time range, rows, main class, mean confidence."""
    return rollups.track_lifetimes(_detections(spark, tables_dir))


def clip_track_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracks and the longest track's frame span per clip."""
    return rollups.clip_track_counts(_detections(spark, tables_dir))


def session_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest gap between consecutive clips per session, to find recording outages."""
    return rollups.session_gap_report(_detections(spark, tables_dir))


def crowded_frames(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Frames holding at least ``threshold`` detections."""
    return rollups.crowded_frames(_detections(spark, tables_dir), threshold)


def class_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two classes appear in the same clip."""
    return rollups.class_pair_cooccurrence(_detections(spark, tables_dir))


def low_confidence_clips(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Clips whose best detection is below ``threshold``."""
    return rollups.low_confidence_clips(_detections(spark, tables_dir), threshold)


def weekly_clip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clips and rows per week of the clip's start and tier."""
    return rollups.weekly_clip_counts(_detections(spark, tables_dir))


def hourly_near_miss_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-miss share of clips by UTC hour of the clip's start."""
    return rollups.hourly_near_miss_profile(_detections(spark, tables_dir))


def bbox_size_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical box width, height and area per class."""
    return rollups.bbox_size_by_class(_detections(spark, tables_dir))


def approx_confidence_quantiles_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate confidence quantiles per class."""
    return rollups.approx_confidence_quantiles_by_class(_detections(spark, tables_dir))


def approx_distinct_tracks_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximately distinct tracks per date."""
    return rollups.approx_distinct_tracks_by_date(_detections(spark, tables_dir))


def catalog_date_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, clips, near-miss clips and sessions per date partition."""
    return rollups.catalog_date_inventory(_detections(spark, tables_dir))


def midnight_crossing_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clips whose rows span more than one date partition."""
    return rollups.midnight_crossing_clips(_detections(spark, tables_dir))


def frame_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame range and frames without detections per clip."""
    return rollups.frame_gap_report(_detections(spark, tables_dir))


def duplicate_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows per clip."""
    return quality.duplicate_packets(_detections(spark, tables_dir))


def detection_sanity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking basic value rules, per clip and rule."""
    return quality.detection_sanity_check(_detections(spark, tables_dir))


def class_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class names differing only in case or surrounding white space."""
    return quality.class_name_variants(_detections(spark, tables_dir))


def closest_track_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close the tracked objects of each clip came to each other."""
    return rollups.closest_track_approaches(_detections(spark, tables_dir))


def near_miss_other_footage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every other clip recorded at the time of each near miss."""
    return near_misses.near_miss_other_footage(_detections(spark, tables_dir))


def missed_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary hits ranked by how close objects came, to find near misses that the camera misjudged."""
    return near_misses.missed_near_misses(_detections(spark, tables_dir))
