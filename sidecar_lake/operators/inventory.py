"""Cross-checks between the raw area, the ledger and the catalog.

These read keys and metadata only (never object contents), join the three
key sets on exact strings and report what does not line up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.functions.keys import clip_key_parts, normalize_prefix, object_kind, sidecar_key
from sidecar_lake.schema import CLIP_ID_COLUMNS, RAW_PREFIX, SIDECAR_SUFFIX, VIDEO_SUFFIX
from sidecar_lake.sources.ledger import ledger_keys, parse_ledger
from sidecar_lake.sources.raw_area import list_clips, metadata


def raw_area_inventory(raw_objects, prefix: str = RAW_PREFIX) -> DataFrame:
    """Objects, bytes and empty objects per kind of object (table or file tree)."""
    kinds = metadata(raw_objects).select(object_kind(F.col("key"), prefix).alias("kind"), "size")
    return kinds.groupBy("kind").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").cast("long").alias("bytes"),
        F.count_if(F.col("size") == 0).alias("empty_objects"),
    )


def unpaired_clip_objects(raw_objects, prefix: str = RAW_PREFIX) -> DataFrame:
    """Sidecars without their video and videos without their sidecar (table or file tree).

    Both kinds are stacked and grouped on (session, tier, stem): a group with
    one member is unpaired. One shuffle, with no join.
    """
    prefix = normalize_prefix(prefix)
    objects = metadata(raw_objects).select("key").where(F.col("key").startswith(prefix))
    side = clip_key_parts(F.col("key"), prefix, SIDECAR_SUFFIX)
    video = clip_key_parts(F.col("key"), prefix, VIDEO_SUFFIX)
    stacked = objects.select(
        "key",
        F.when(side.ok, "sidecar").when(video.ok, "video").alias("kind"),
        F.when(side.ok, side.session_id).otherwise(video.session_id).alias("session_id"),
        F.when(side.ok, side.tier).otherwise(video.tier).alias("tier"),
        F.when(side.ok, side.clip_stem).otherwise(video.clip_stem).alias("clip_stem"),
    ).where(F.col("kind").isNotNull())
    groups = stacked.groupBy("session_id", "tier", "clip_stem").agg(
        F.count(F.lit(1)).alias("n"), F.min("key").alias("key"), F.min("kind").alias("kind")
    )
    return groups.where(F.col("n") == 1).select(
        "key",
        "session_id",
        "tier",
        "clip_stem",
        F.when(F.col("kind") == "sidecar", "video").otherwise("sidecar").alias("missing"),
    )


def pending_clips(raw_objects: DataFrame, ledger_lines: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Listed clip sidecars whose key is not in the ledger (the sync's dry run)."""
    return list_clips(raw_objects, prefix).join(ledger_keys(ledger_lines), "key", "left_anti")


def pending_backlog_by_session(
    raw_objects: DataFrame, ledger_lines: DataFrame, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Pending sidecars, their bytes and the oldest upload per session."""
    return (
        pending_clips(raw_objects, ledger_lines, prefix)
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("pending_clips"),
            F.sum("size").cast("long").alias("pending_bytes"),
            F.min("modified_at").alias("oldest_upload"),
        )
        .orderBy(F.col("pending_clips").desc(), F.col("session_id").asc())
    )


def changed_processed_clips(
    raw_objects: DataFrame, ledger_lines: DataFrame, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Processed sidecars uploaded again after they were last marked."""
    last = parse_ledger(ledger_lines).groupBy("key").agg(F.max("processed_at").alias("last_processed_at"))
    listed = list_clips(raw_objects, prefix).select("key", "modified_at")
    return listed.join(last, "key").where(F.col("modified_at") > F.col("last_processed_at")).select(
        "key", "last_processed_at", "modified_at"
    )


def catalog_ledger_reconcile(
    raw_objects: DataFrame, ledger_lines: DataFrame, detections: DataFrame, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Keys missing from at least one of the listing, the ledger and the catalog.

    Each set is reduced to distinct keys, tagged, stacked and grouped on the
    key, so the comparison is one shuffle of keys.
    """
    listed = list_clips(raw_objects, prefix).select("key", F.lit(1).alias("src"))
    marked = ledger_keys(ledger_lines).select("key", F.lit(2).alias("src"))
    cataloged = (
        detections.select(*CLIP_ID_COLUMNS)
        .distinct()
        .select(
            sidecar_key(F.col("session_id"), F.col("tier"), F.col("clip_id"), prefix).alias("key"),
            F.lit(4).alias("src"),
        )
    )
    flags = listed.unionByName(marked).unionByName(cataloged).groupBy("key").agg(
        F.bit_or("src").alias("mask")
    )
    return flags.where(F.col("mask") != 7).select(
        "key",
        (F.col("mask").bitwiseAND(1) != 0).alias("in_listing"),
        (F.col("mask").bitwiseAND(2) != 0).alias("in_ledger"),
        (F.col("mask").bitwiseAND(4) != 0).alias("in_catalog"),
    )
