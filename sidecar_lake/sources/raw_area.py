"""The raw object area: clip sidecars, their videos and session summaries.

The area is either a table of objects (key, size, modified_at, content) or a
``FileTree`` of files. A listing never touches contents: from a table it does
not select ``content``, so Parquet column pruning keeps the bytes unread; from
a file tree it lists file metadata only. Only the clips a job decides to
decode have their bytes read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidecar_lake.functions.keys import clip_key_parts, normalize_prefix
from sidecar_lake.schema import RAW_PREFIX, SIDECAR_SUFFIX


def parse_clip_keys(keys: DataFrame, prefix: str = RAW_PREFIX, key_col: str = "key") -> DataFrame:
    """Keep well-formed clip sidecar keys and split them into their segments."""
    parts = clip_key_parts(F.col(key_col), prefix, SIDECAR_SUFFIX)
    return keys.where(parts.ok).select(
        F.col(key_col).alias("key"),
        parts.session_id.alias("session_id"),
        parts.tier.alias("tier"),
        parts.clip_stem.alias("clip_stem"),
    )


def metadata(raw_objects) -> DataFrame:
    """key, size and modified_at of a raw area given as a table or a file tree."""
    from sidecar_lake.sources.file_tree import FileTree

    if isinstance(raw_objects, FileTree):
        return raw_objects.listing()
    return raw_objects.select("key", "size", "modified_at")


def list_clips(raw_objects, prefix: str = RAW_PREFIX) -> DataFrame:
    """Every clip sidecar with its size and upload time, contents unread.

    ``raw_objects`` is the objects table or a ``FileTree``. The literal prefix
    reaches a table scan as a pushed filter; zero-byte sidecars are listed
    like any other.
    """
    prefix = normalize_prefix(prefix)
    objects = metadata(raw_objects).where(F.col("key").startswith(prefix))
    parts = clip_key_parts(F.col("key"), prefix, SIDECAR_SUFFIX)
    return objects.where(parts.ok).select(
        "key",
        parts.session_id.alias("session_id"),
        parts.tier.alias("tier"),
        parts.clip_stem.alias("clip_stem"),
        "size",
        "modified_at",
    )


def spread(files: DataFrame, source: DataFrame) -> DataFrame:
    """Give every core a share of the files when the source has fewer splits.

    Decoding costs CPU per byte, so a raw area stored in a few large Parquet
    files is hash-partitioned on the key before decoding. A raw area that
    already has a split per core is decoded where it is read, moving no
    bytes. Only the source scan is asked for its splits, which plans the scan
    without running anything.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores * 2, "key")


def stored_bytes() -> Column:
    """An object's content; no content is empty for a zero-byte object and unread (null) for any other."""
    return F.coalesce("content", F.when(F.col("size") == 0, F.lit(b"")))


def key_ranges(keys: DataFrame, most: int = 200) -> Column:
    """A condition on ``key`` that holds for all of ``keys`` and for few others, for a scan to skip data by.

    It gives the first and last key of each folder, or of all keys together if
    they lie in more than ``most`` folders.
    """
    found = keys.where(F.col("key").isNotNull())
    ends = [F.min("key").alias("first"), F.max("key").alias("last")]
    ranges = found.groupBy(F.regexp_extract("key", "(?s)^(.*)/", 1)).agg(*ends).select("first", "last").limit(most + 1).collect()
    if len(ranges) > most:
        ranges = found.agg(*ends).collect()
    return reduce(or_, [F.col("key").between(r["first"], r["last"]) for r in ranges], F.lit(False))


def read_clip_bytes(raw_objects, keys: DataFrame, prefix: str = RAW_PREFIX, few: bool = False) -> DataFrame:
    """The bytes of the chosen clip keys only: key, tier, content.

    ``keys`` has a ``key`` column decided beforehand (for instance the pending
    clips). Content is null if the object is missing or could not be read.
    With ``few``, the ranges that the keys lie in are looked up first, so that
    the scan of a table skips the row groups and pages between them; that pays
    if the keys are few among all and stored, not computed anew.
    """
    from sidecar_lake.sources.file_tree import FileTree

    chosen = keys.select("key").distinct()
    if isinstance(raw_objects, FileTree):
        parts = clip_key_parts(F.col("key"), prefix, SIDECAR_SUFFIX)
        spread_keys = chosen.repartition(chosen.sparkSession.sparkContext.defaultParallelism * 2, "key")
        return raw_objects.read(spread_keys).select("key", parts.tier.alias("tier"), "content")
    parts = clip_key_parts(F.col("key"), prefix, SIDECAR_SUFFIX)
    # Only sidecars reach the join: the content of videos and other objects is dropped at the scan.
    in_area = F.col("key").startswith(normalize_prefix(prefix)) & F.col("key").endswith(SIDECAR_SUFFIX)
    if few:
        in_area = in_area & key_ranges(chosen)
    blobs = raw_objects.where(in_area & parts.ok).select("key", stored_bytes().alias("content"))
    chosen_blobs = blobs.join(chosen, "key", "left_semi").select("key", parts.tier.alias("tier"), "content")
    return spread(chosen_blobs, blobs)


def all_clip_bytes(raw_objects, prefix: str = RAW_PREFIX) -> DataFrame:
    """Every clip sidecar's key, tier, upload time and content."""
    from sidecar_lake.sources.file_tree import FileTree

    if isinstance(raw_objects, FileTree):
        listed = list_clips(raw_objects, prefix).select("key", "tier", "modified_at")
        return listed.join(read_clip_bytes(raw_objects, listed, prefix).drop("tier"), "key")
    prefix = normalize_prefix(prefix)
    parts = clip_key_parts(F.col("key"), prefix, SIDECAR_SUFFIX)
    scan = raw_objects.where(F.col("key").startswith(prefix))
    clips = scan.where(parts.ok).select(
        "key",
        parts.tier.alias("tier"),
        "modified_at",
        stored_bytes().alias("content"),
    )
    return spread(clips, scan)
