"""Roll-ups of the detections catalog by session, track, frame, class and date.

Each is a grouping the optimizer can split into a partial aggregate before the
shuffle and a final one after it. Where a result needs two levels (clips per
session, clips per week) the plan first rolls rows up to clips, which shrinks
the data by the clip length, and only then groups the clips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sidecar_lake.functions.timestamps import utc_date, utc_hour, week_start
from sidecar_lake.operators.search import summarize_clips
from sidecar_lake.schema import CLIP_ID_COLUMNS, NEAR_MISSES, RAW_PREFIX

TRACK_COLUMNS = [*CLIP_ID_COLUMNS, "track_id"]
FRAME_COLUMNS = [*CLIP_ID_COLUMNS, "frame_id"]


def _is_near_miss(tier_col: str = "tier"):
    return F.col(tier_col) == F.lit(NEAR_MISSES)


def _clip_starts(detections: DataFrame) -> DataFrame:
    """Per clip: its start time and row count (rows of every date included)."""
    return detections.groupBy(*CLIP_ID_COLUMNS).agg(
        F.min("timestamp").alias("started_at"), F.count(F.lit(1)).alias("rows")
    )


def session_summary(detections: DataFrame) -> DataFrame:
    """Per session: clips, near-miss clips, rows, time span and classes seen.

    Rows roll up to clips first. Each clip then gives one row per class, the
    first of which carries the clip's counts, so one grouping gathers both and
    a session's class set stays bounded by the class vocabulary.
    """
    per_clip = detections.groupBy(*CLIP_ID_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.collect_set("class_name").alias("classes"),
    )
    per_class = per_clip.select("*", F.posexplode_outer("classes").alias("pos", "class_name"))
    first = F.coalesce("pos", F.lit(0)) == 0
    return per_class.groupBy("session_id").agg(
        F.count_if(first).alias("clips"),
        F.count_if(first & _is_near_miss()).alias("near_miss_clips"),
        F.sum(F.when(first, F.col("rows")).otherwise(0)).cast("long").alias("detections"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sort_array(F.collect_set("class_name")).alias("classes"),
    )


def top_sessions_by_near_misses(detections: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the most near-miss clips; ties by session id.

    Each session reduces to one row before ranking, and the top ``k`` comes from
    a global sort with a limit, which Spark runs as a per-partition top-k.
    """
    per_clip = (
        detections.where(_is_near_miss())
        .groupBy("session_id", "clip_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_session = per_clip.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("near_miss_clips"), F.sum("rows").cast("long").alias("detections")
    )
    top = per_session.orderBy(F.col("near_miss_clips").desc(), F.col("session_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("near_miss_clips").desc(), F.col("session_id").asc())),
    )
    return ranked.select("rank", "session_id", "near_miss_clips", "detections")


def track_lifetimes(detections: DataFrame) -> DataFrame:
    """Per track: frame and time range, rows, main class and mean confidence.

    The main class is the most frequent class of the track, ties to the smallest
    by code point; the mean ignores NaN confidences and is null without any.
    """
    return detections.groupBy(*TRACK_COLUMNS).agg(
        F.min("frame_id").alias("first_frame"),
        F.max("frame_id").alias("last_frame"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("detections"),
        F.mode("class_name", deterministic=True).alias("main_class"),
        F.avg(F.when(~F.isnan("confidence"), F.col("confidence").cast("double"))).alias("mean_confidence"),
    )


def closest_track_approaches(detections: DataFrame) -> DataFrame:
    """Per clip and pair of tracks seen in one frame: their smallest distance and its frame.

    Distances lie between box centres, in pixels. Rows with a box value that
    is NaN or infinite have no centre and are left out. Tracks are paired
    within frames only, and each frame's pairs reduce to one row per pair.
    """
    corners = [F.col(c).cast("double") for c in ("x1", "y1", "x2", "y2")]
    finite = F.lit(True)
    for corner in corners:
        finite = finite & (F.abs(corner) < F.lit(float("inf")))
    x1, y1, x2, y2 = corners
    centres = (
        detections.where(finite)
        .select(*FRAME_COLUMNS, "track_id", ((x1 + x2) / 2).alias("x"), ((y1 + y2) / 2).alias("y"))
        .distinct()
    )
    a = centres.select(*FRAME_COLUMNS, F.col("track_id").alias("track_a"), F.col("x").alias("xa"), F.col("y").alias("ya"))
    b = centres.select(*FRAME_COLUMNS, F.col("track_id").alias("track_b"), F.col("x").alias("xb"), F.col("y").alias("yb"))
    distance = F.hypot(F.col("xa") - F.col("xb"), F.col("ya") - F.col("yb"))
    meetings = (
        a.join(b, FRAME_COLUMNS)
        .where("track_a < track_b")
        .groupBy(*FRAME_COLUMNS, "track_a", "track_b")
        .agg(F.min(distance).alias("distance"))
    )
    pairs = meetings.groupBy(*CLIP_ID_COLUMNS, "track_a", "track_b").agg(
        F.count(F.lit(1)).alias("shared_frames"), F.min(F.struct("distance", "frame_id")).alias("closest")
    )
    main = detections.groupBy(*TRACK_COLUMNS).agg(F.mode("class_name", deterministic=True).alias("main_class"))
    for side in ("a", "b"):
        named = main.select(
            *CLIP_ID_COLUMNS, F.col("track_id").alias(f"track_{side}"), F.col("main_class").alias(f"class_{side}")
        )
        pairs = pairs.join(named, [*CLIP_ID_COLUMNS, f"track_{side}"])
    return pairs.select(
        *CLIP_ID_COLUMNS,
        "track_a",
        "track_b",
        "class_a",
        "class_b",
        "shared_frames",
        F.col("closest.distance").alias("min_distance"),
        F.col("closest.frame_id").alias("closest_frame"),
    )


def clip_track_counts(detections: DataFrame) -> DataFrame:
    """Per clip: distinct tracks and the longest track's frame span, to rank busy scenes.

    Rows roll up to tracks first (partial aggregation), then tracks to clips.
    """
    tracks = detections.groupBy(*TRACK_COLUMNS).agg(
        (F.max("frame_id").cast("long") - F.min("frame_id").cast("long") + 1).alias("span")
    )
    return tracks.groupBy(*CLIP_ID_COLUMNS).agg(
        F.count(F.lit(1)).alias("tracks"), F.max("span").alias("longest_track_frames")
    )


def crowded_frames(detections: DataFrame, threshold: int = 5) -> DataFrame:
    """Frames with at least ``threshold`` rows: rows, distinct tracks, classes, time."""
    return (
        detections.groupBy(*FRAME_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("detections"),
            F.size(F.collect_set("track_id")).cast("long").alias("tracks"),
            F.sort_array(F.collect_set("class_name")).alias("classes"),
            F.min("timestamp").alias("timestamp"),
        )
        .where(F.col("detections") >= threshold)
    )


def class_pair_cooccurrence(detections: DataFrame) -> DataFrame:
    """Clips holding both of two different classes, overall and in near misses.

    Pairs are formed from each clip's sorted set of distinct classes, which is
    bounded by the class vocabulary, never from the clip's rows; the pair
    counts are then summed with a partial aggregate before the shuffle.
    """
    per_clip = detections.groupBy(*CLIP_ID_COLUMNS).agg(
        F.sort_array(F.collect_set("class_name")).alias("classes")
    )
    n = F.size("classes")
    pairs = per_clip.select(
        _is_near_miss().alias("near_miss"),
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                    lambda i: F.transform(
                        F.slice("classes", i + 1, F.greatest(n - i, F.lit(0))),
                        lambda b: F.struct(F.element_at("classes", i).alias("class_a"), b.alias("class_b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(F.col("pair.class_a").alias("class_a"), F.col("pair.class_b").alias("class_b")).agg(
        F.count(F.lit(1)).alias("clips"), F.count_if("near_miss").alias("near_miss_clips")
    )


def low_confidence_clips(detections: DataFrame, threshold: float = 0.5, prefix: str = RAW_PREFIX) -> DataFrame:
    """Clips whose peak confidence is below ``threshold``; a NaN peak never is."""
    summaries = summarize_clips(detections, prefix)
    return summaries.where(
        ~F.isnan("peak_confidence") & (F.col("peak_confidence") < F.lit(threshold).cast("float"))
    ).select(*CLIP_ID_COLUMNS, "peak_confidence", "detections", "started_at", "ts_key")


def weekly_clip_counts(detections: DataFrame) -> DataFrame:
    """Clips and their rows per (week of the clip's start, tier)."""
    clips = _clip_starts(detections).withColumn("week_start", week_start(utc_date(F.col("started_at"))))
    return clips.groupBy("week_start", "tier").agg(
        F.count(F.lit(1)).alias("clips"), F.sum("rows").cast("long").alias("detections")
    )


def hourly_near_miss_profile(detections: DataFrame) -> DataFrame:
    """Clips and the near-miss share by the UTC hour of each clip's start."""
    clips = _clip_starts(detections).withColumn("hour", utc_hour(F.col("started_at")))
    return (
        clips.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("clips"), F.count_if(_is_near_miss()).alias("near_miss_clips"))
        .withColumn("near_miss_share", F.col("near_miss_clips").cast("double") / F.col("clips"))
    )


def bbox_size_by_class(detections: DataFrame) -> DataFrame:
    """Mean box width, height and area and the largest area per class."""
    width = F.abs(F.col("x2").cast("double") - F.col("x1").cast("double"))
    height = F.abs(F.col("y2").cast("double") - F.col("y1").cast("double"))
    sized = detections.select("class_name", width.alias("w"), height.alias("h"))
    return sized.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("w").alias("mean_width"),
        F.avg("h").alias("mean_height"),
        F.avg(F.col("w") * F.col("h")).alias("mean_area"),
        F.max(F.col("w") * F.col("h")).alias("max_area"),
    )


def approx_confidence_quantiles_by_class(detections: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of confidence per class.

    The quantile sketch is mergeable, so each task summarizes its rows and only
    the sketches are shuffled; ``accuracy`` bounds the rank error at
    ``1 / accuracy`` of the class's rows. NaN confidences are left out.
    """
    kept = detections.where(~F.isnan("confidence"))
    q = F.percentile_approx("confidence", [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "class_name",
            "rows",
            F.col("q")[0].cast("float").alias("p50"),
            F.col("q")[1].cast("float").alias("p90"),
            F.col("q")[2].cast("float").alias("p99"),
        )
    )


def approx_distinct_tracks_by_date(detections: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rows and approximately distinct tracks per date.

    Tracks are counted with a mergeable HyperLogLog sketch of a 64-bit hash of
    the track identity: tasks build sketches, only sketches are shuffled, and a
    small date keeps its exact coupon list, so small counts come out exact.
    """
    track_hash = F.xxhash64(*[F.col(c) for c in TRACK_COLUMNS])
    return detections.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(track_hash, lg_config_k)).alias("tracks"),
    )


def catalog_date_inventory(detections: DataFrame) -> DataFrame:
    """Per date: rows, clips, near-miss clips and sessions with a row that day."""
    per_clip = detections.groupBy("date", *CLIP_ID_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    per_session = per_clip.groupBy("date", "session_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("clips"),
        F.count_if(_is_near_miss()).alias("near_miss_clips"),
    )
    return per_session.groupBy("date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("clips").cast("long").alias("clips"),
        F.sum("near_miss_clips").cast("long").alias("near_miss_clips"),
        F.count(F.lit(1)).alias("sessions"),
    )


def midnight_crossing_clips(detections: DataFrame) -> DataFrame:
    """Clips whose rows lie in two or more date partitions."""
    per_date = detections.groupBy(*CLIP_ID_COLUMNS, "date").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_date.groupBy(*CLIP_ID_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("rows").cast("long").alias("rows"),
        )
        .where(F.col("dates") >= 2)
    )


def frame_gap_report(detections: DataFrame) -> DataFrame:
    """Per clip: frame range and how many frames in it have no detection."""
    per_frame = detections.groupBy(*FRAME_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_frame.groupBy(*CLIP_ID_COLUMNS)
        .agg(
            F.min("frame_id").alias("first_frame"),
            F.max("frame_id").alias("last_frame"),
            F.count(F.lit(1)).alias("frames_with_detections"),
        )
        .withColumn(
            "missing_frames",
            F.col("last_frame").cast("long") - F.col("first_frame").cast("long") + 1 - F.col("frames_with_detections"),
        )
    )


def session_gap_report(detections: DataFrame) -> DataFrame:
    """Per session: clips and the largest gap between consecutive clips.

    Clips are ordered by start time within their session (ties by end time
    and clip identity). A gap is a clip's start minus the end of the clip
    before it, in seconds; ``largest_gap_seconds`` is null for a session with
    one clip, and ``gap_start`` / ``gap_end`` bound the largest gap.

    The clips are globally range-sorted, so a session holding a large share
    of all clips spans several tasks. Each task takes the previous clip from
    within its partition; a partition's first clip takes it from the last clip
    of the partition before, through a table of one row per partition.
    """
    from sidecar_lake.operators.search import checkpoint_sorted

    clips = detections.groupBy(*CLIP_ID_COLUMNS).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at")
    )
    order = ["session_id", "started_at", "ended_at", "clip_id", "tier"]
    ordered = checkpoint_sorted(clips.orderBy(*order))
    rows = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    within = Window.partitionBy("_part").orderBy("_id")
    rows = rows.withColumn("_prev_session", F.lag("session_id").over(within)).withColumn(
        "_prev_end", F.lag("ended_at").over(within)
    )
    last = rows.groupBy("_part").agg(
        F.max_by("session_id", "_id").alias("_edge_session"), F.max_by("ended_at", "_id").alias("_edge_end")
    )
    edges = last.select((F.col("_part") + 1).alias("_part"), "_edge_session", "_edge_end")
    first = rows.join(F.broadcast(edges), "_part", "left")
    prev_session = F.coalesce("_prev_session", "_edge_session")
    prev_end = F.when(F.col("_prev_session").isNotNull(), F.col("_prev_end")).otherwise(F.col("_edge_end"))
    gaps = first.select(
        "session_id",
        "started_at",
        F.when(prev_session == F.col("session_id"), prev_end).alias("prev_end"),
    ).withColumn(
        "gap", (F.unix_micros("started_at") - F.unix_micros("prev_end")) / F.lit(1_000_000.0)
    )
    return gaps.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("clips"),
        F.max("gap").alias("largest_gap_seconds"),
        F.max_by("prev_end", F.struct(F.col("gap"), F.col("started_at"))).alias("gap_start"),
        F.max_by("started_at", F.struct(F.col("gap"), F.col("started_at"))).alias("gap_end"),
    ).select(
        "session_id",
        "clips",
        "largest_gap_seconds",
        F.when(F.col("largest_gap_seconds").isNotNull(), F.col("gap_start")).alias("gap_start"),
        F.when(F.col("largest_gap_seconds").isNotNull(), F.col("gap_end")).alias("gap_end"),
    )
