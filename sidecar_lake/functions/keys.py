"""Object keys of the raw area, as Spark column expressions.

A clip sidecar lives at ``{prefix}{session}/{tier}/{clip}.klv`` beside its video
``{prefix}{session}/{tier}/{clip}.ts``. Everything is built from string
functions the optimizer understands, so a literal prefix reaches the Parquet
scan as a pushed ``StringStartsWith`` filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sidecar_lake.schema import RAW_PREFIX, SIDECAR_SUFFIX, SUMMARY_NAME, VIDEO_SUFFIX


def normalize_prefix(prefix: str = RAW_PREFIX) -> str:
    """A prefix given without its trailing slash gets one."""
    return prefix if prefix.endswith("/") else prefix + "/"


@dataclass(frozen=True)
class KeyParts:
    """Parsed parts of an object key; ``ok`` is false for every other key."""

    ok: Column
    session_id: Column
    tier: Column
    clip_stem: Column


def clip_key_parts(key: Column, prefix: str = RAW_PREFIX, suffix: str = SIDECAR_SUFFIX) -> KeyParts:
    """Split ``{prefix}{session}/{tier}/{stem}{suffix}`` into its three segments.

    The key must start with the prefix, end with the suffix (case-sensitive)
    and hold exactly three non-empty segments in between. Segments are kept
    byte for byte: nothing is decoded, trimmed or case-folded.
    """
    prefix = normalize_prefix(prefix)
    start = len(prefix) + 1
    middle_len = F.length(key) - F.lit(len(prefix) + len(suffix))
    middle = key.substr(F.lit(start), middle_len)
    parts = F.split(middle, "/", -1)
    ok = (
        key.startswith(prefix)
        & key.endswith(suffix)
        & (middle_len >= 0)
        & (F.size(parts) == 3)
        & F.forall(parts, lambda p: p != F.lit(""))
    )
    return KeyParts(
        ok=F.coalesce(ok, F.lit(False)),
        session_id=F.element_at(parts, 1),
        tier=F.element_at(parts, 2),
        clip_stem=F.element_at(parts, 3),
    )


def is_session_summary(key: Column, prefix: str = RAW_PREFIX) -> Column:
    """``{prefix}{session}/session_summary.json`` with one non-empty segment."""
    prefix = normalize_prefix(prefix)
    tail = "/" + SUMMARY_NAME
    middle_len = F.length(key) - F.lit(len(prefix) + len(tail))
    middle = key.substr(F.lit(len(prefix) + 1), middle_len)
    return F.coalesce(
        key.startswith(prefix)
        & key.endswith(tail)
        & (middle_len > 0)
        & ~middle.contains("/"),
        F.lit(False),
    )


def object_kind(key: Column, prefix: str = RAW_PREFIX) -> Column:
    """Classify a raw-area key as sidecar, video, summary, marker or other."""
    sidecar = clip_key_parts(key, prefix, SIDECAR_SUFFIX).ok
    video = clip_key_parts(key, prefix, VIDEO_SUFFIX).ok
    return (
        F.when(sidecar, "sidecar")
        .when(video, "video")
        .when(is_session_summary(key, prefix), "summary")
        .when(key.endswith("/"), "marker")
        .otherwise("other")
    )


def object_key(
    session_id: Column, tier: Column, clip_id: Column, suffix: str, prefix: str = RAW_PREFIX
) -> Column:
    """Build ``{prefix}{session}/{tier}/{clip}{suffix}``; null if any part is null."""
    return F.concat(
        F.lit(normalize_prefix(prefix)), session_id, F.lit("/"), tier, F.lit("/"), clip_id, F.lit(suffix)
    )


def video_key(session_id: Column, tier: Column, clip_id: Column, prefix: str = RAW_PREFIX) -> Column:
    """The object key of a clip's video, so a found clip can be fetched."""
    return object_key(session_id, tier, clip_id, VIDEO_SUFFIX, prefix)


def sidecar_key(session_id: Column, tier: Column, clip_id: Column, prefix: str = RAW_PREFIX) -> Column:
    """The object key a clip's sidecar is uploaded under."""
    return object_key(session_id, tier, clip_id, SIDECAR_SUFFIX, prefix)
