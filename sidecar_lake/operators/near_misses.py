"""Looking closer at near misses: other footage of the moment, and clips that may have been misjudged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sidecar_lake.functions.keys import video_key
from sidecar_lake.operators.rollups import closest_track_approaches
from sidecar_lake.schema import CLIP_ID_COLUMNS, HITS, NEAR_MISSES, RAW_PREFIX

# Clips meet in cells of 2**6 seconds, longer ones in cells of 2**7, 2**8 and so on.
_SHORTEST_CELL = 6


def _cell(moment: str) -> Column:
    return F.call_function("shiftright", F.unix_seconds(moment), F.col("size"))


def _started_during(clips: DataFrame, others: DataFrame) -> DataFrame:
    """Each clip ``c`` with every other ``o`` that starts between its first and last instant, both included.

    A clip lies in the one or two cells of the smallest size that is at least
    its duration. A start is looked up only in cells of the sizes that clips
    need, so long cells, which hold many starts, are used for long clips alone.
    """
    duration = F.unix_seconds("end") - F.unix_seconds("start")
    placed = clips.withColumn("size", F.greatest(F.lit(_SHORTEST_CELL), F.length(F.bin(duration))))
    sizes = placed.select("size").distinct()
    placed = placed.withColumn("cell", F.explode(F.array_distinct(F.array(_cell("start"), _cell("end")))))
    starts = others.crossJoin(F.broadcast(sizes)).withColumn("cell", _cell("start"))
    return placed.alias("c").join(
        starts.alias("o"),
        (F.col("c.size") == F.col("o.size")) & (F.col("c.cell") == F.col("o.cell")) & F.col("o.start").between(F.col("c.start"), F.col("c.end")),
    )


def near_miss_other_footage(detections: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Each near-miss clip with every other clip that was recorded at the same time, by any camera.

    Of two clips with a common instant, one starts while the other lasts. Clips
    that start together are found from the near miss only, so each pair comes once.
    """
    clips = detections.groupBy(*CLIP_ID_COLUMNS).agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end"))
    clips = clips.where(F.col("start").isNotNull())
    near = clips.where(F.col("tier") == NEAR_MISSES)
    same = F.lit(True)
    for name in CLIP_ID_COLUMNS:
        same = same & F.col(f"c.{name}").eqNullSafe(F.col(f"o.{name}"))

    def pairs(miss: str, other: str) -> list[Column]:
        return [
            F.col(f"{miss}.session_id").alias("session_id"),
            F.col(f"{miss}.clip_id").alias("clip_id"),
            F.col(f"{other}.session_id").alias("other_session_id"),
            F.col(f"{other}.clip_id").alias("other_clip_id"),
            F.col(f"{other}.tier").alias("other_tier"),
            F.greatest("c.start", "o.start").alias("overlap_start"),
            F.least("c.end", "o.end").alias("overlap_end"),
            video_key(F.col(f"{other}.session_id"), F.col(f"{other}.tier"), F.col(f"{other}.clip_id"), prefix).alias("other_ts_key"),
        ]

    later = _started_during(near, clips).where(~same).select(*pairs("c", "o"))
    earlier = _started_during(clips, near).where(F.col("c.start") < F.col("o.start")).select(*pairs("o", "c"))
    return later.unionByName(earlier)


def missed_near_misses(detections: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Clips filed as hits by how close objects came, beside the share of near misses that were no closer.

    The shares come from counts per distinct distance, summed within each pixel
    and over the pixels beyond, so no task has to sort all clips.
    """
    closest = F.min_by(F.struct("track_a", "track_b", "class_a", "class_b", "min_distance", "closest_frame"), F.struct("min_distance", "track_a", "track_b"))
    clips = closest_track_approaches(detections).groupBy(*CLIP_ID_COLUMNS).agg(closest.alias("c")).select(*CLIP_ID_COLUMNS, "c.*")
    clips = clips.where(F.col("tier").isin(HITS, NEAR_MISSES))
    counts = clips.groupBy("min_distance").agg(F.count_if(F.col("tier") == NEAR_MISSES).alias("near"))
    counts = counts.withColumn("pixel", F.floor("min_distance"))
    pixels = counts.groupBy("pixel").agg(F.sum("near").alias("own"))
    upwards = Window.orderBy(F.desc("pixel")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = pixels.select("pixel", F.coalesce(F.sum("own").over(upwards), F.lit(0)).alias("beyond"), F.sum("own").over(Window.partitionBy(F.lit(0))).alias("all"))
    inside = F.sum("near").over(Window.partitionBy("pixel").orderBy(F.desc("min_distance")))
    shares = counts.withColumn("inside", inside).join(beyond, "pixel").select(
        "min_distance", F.when(F.col("all") > 0, (F.col("inside") + F.col("beyond")) / F.col("all")).alias("near_miss_share")
    )
    return (
        clips.where(F.col("tier") == HITS)
        .join(shares, "min_distance")
        .select(
            "session_id",
            "clip_id",
            "track_a",
            "track_b",
            "class_a",
            "class_b",
            "min_distance",
            "closest_frame",
            "near_miss_share",
            video_key(F.col("session_id"), F.col("tier"), F.col("clip_id"), prefix).alias("ts_key"),
        )
        .orderBy("min_distance")
    )
