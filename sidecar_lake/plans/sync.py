"""Keeping the catalog current: the incremental sync and its relatives.

The sync lists the raw area, subtracts the ledger (looked up by key in a store
that follows it), reads and decodes only the
pending sidecars, appends their rows without duplicating any clip-date, and
only then marks the processed keys in the ledger. A crash after the data
write and before the mark is harmless: the replay finds the clip-dates
present and adds nothing. A clip that cannot be decoded or typed is reported
and left unmarked, and does not stop the other clips.

Intermediate results are staged as Parquet in the session's shared checkpoint
folder, which cuts lineage and keeps every later step, the status report
included, from being recomputed against the updated catalog or ledger.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake.operators import decode
from sidecar_lake.plans.clip_states import ClipStates
from sidecar_lake.schema import CLIP_ID_COLUMNS, DETECTION_COLUMNS, RAW_PREFIX
from sidecar_lake.session import checkpoint_root, configure, stage
from sidecar_lake.sinks import catalog_writer, ledger_writer
from sidecar_lake.sinks.catalog_writer import CLIP_DATE_COLUMNS
from sidecar_lake.sinks.quarantine import add_rejections
from sidecar_lake.sources.catalog import detections_path, ledger_path, read_detections
from sidecar_lake.sources.ledger import lines_from_files, parse_ledger
from sidecar_lake.sources.raw_area import metadata as raw_metadata
from sidecar_lake.sources.raw_area import list_clips, read_clip_bytes
from sidecar_lake.streaming.write_log import WriteLog

@dataclass
class SyncResult:
    """The outcome of one sync run; every frame is materialized."""

    status: DataFrame  # key, status, rows_written per listed clip key
    marked: DataFrame | None  # key, processed_at appended to the ledger
    rejected: DataFrame  # key, error, packet_no of clips that failed
    written: DataFrame  # key plus the 13 columns of every row written
    files: list[str] = field(default_factory=list)

    def report(self) -> DataFrame:
        """One row: listed, already_done, processed, failed, rows_written, files_written."""
        s = self.status
        return s.agg(
            F.count(F.lit(1)).alias("listed"),
            F.count_if(F.col("status") == "already_done").alias("already_done"),
            F.count_if(F.col("status") == "processed").alias("processed"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.coalesce(F.sum("rows_written"), F.lit(0)).cast("long").alias("rows_written"),
        ).withColumn("files_written", F.lit(len(self.files)).cast("long"))


def quarantine_path(catalog_root: str) -> str:
    """Table of clip keys the sync set aside, with the first reason."""
    return f"{catalog_root.rstrip('/')}/_quarantine"


def ledger_lines(spark: SparkSession, catalog_root: str) -> DataFrame:
    """The ledger objects of a catalog root as lines."""
    return lines_from_files(spark, ledger_path(catalog_root))


def clip_states(spark: SparkSession, catalog_root: str) -> ClipStates:
    """The store of clip keys beside the ledger of a catalog root."""
    return ClipStates(spark, f"{catalog_root.rstrip('/')}/_clip_states")


def listed_clips(spark: SparkSession, raw_objects: DataFrame, catalog_root: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Every listed clip key with ``done`` telling whether the ledger holds it.

    The keys are looked up in the store of clip keys; only ledger objects that
    it does not cover yet are read.
    """
    clips = list_clips(raw_objects, prefix)
    done = clip_states(spark, catalog_root).processed_keys(ledger_path(catalog_root), clips.select("key"))
    return clips.join(done.withColumn("done", F.lit(True)), "key", "left").select(
        "key", "tier", "size", "modified_at", F.coalesce("done", F.lit(False)).alias("done")
    )


def dry_run(spark: SparkSession, raw_objects: DataFrame, catalog_root: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """The pending clip keys a sync would process; writes nothing."""
    return listed_clips(spark, raw_objects, catalog_root, prefix).where(~F.col("done")).select("key", "tier", "size", "modified_at")


def decode_pending(raw_objects: DataFrame, pending: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Read, decode and assess the bytes of the given keys only; materialized."""
    return stage(decode.decode_files(read_clip_bytes(raw_objects, pending, prefix, few=True)), "decoded")


def run_sync(
    spark: SparkSession,
    raw_objects: DataFrame,
    catalog_root: str,
    prefix: str = RAW_PREFIX,
    processed_at: datetime | None = None,
    table: str | None = None,
    log: WriteLog | None = None,
) -> SyncResult:
    """One idempotent pass: ingest every clip sidecar not yet in the ledger.

    With ``table``, the catalog is also published (or refreshed) as that
    table afterwards, so dates written by this run become visible to it.
    A stream passes its ``log``, by which clips spread over several triggers
    are written as in one run.
    """
    configure(spark)
    checkpoint_root(spark)
    catalog_writer.finish_rewrites(spark, catalog_root)
    clip_states(spark, catalog_root).refresh_from_files(ledger_path(catalog_root))
    # Staged: the listing (the ledger changes during the run), the
    # decoded files (costly to redo) and the clip-dates already in the
    # catalog (the catalog changes during the run). Everything else is a
    # deterministic function of these three and is recomputed where needed.
    listed = stage(listed_clips(spark, raw_objects, catalog_root, prefix), "sync-listing")
    pending = listed.where(~F.col("done"))
    typed = decode_pending(raw_objects, pending, prefix)

    rows = decode.detection_rows(typed, keep=("key",))
    dates = catalog_writer._dates(rows)
    present = catalog_writer.existing_clip_dates(spark, catalog_root, rows, dates)
    if log is not None:
        present = log.closed(present, dates)
    present = stage(present, "present-clip-dates")
    written = rows.join(present, CLIP_DATE_COLUMNS, "left_anti").select("key", *DETECTION_COLUMNS)
    if log is not None:
        log.add(written)
    write = catalog_writer.append_rows(spark, catalog_root, written.select(*DETECTION_COLUMNS), dates)

    rejected = decode.rejected_files(typed)
    add_rejections(spark, quarantine_path(catalog_root), rejected)
    accepted = typed.where(F.col("problem").isNull()).select("key")
    marked = ledger_writer.append_keys(catalog_root, accepted, processed_at)

    per_key = written.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    verdicts = typed.select("key", "problem")
    status = (
        listed.join(verdicts, "key", "left")
        .join(per_key, "key", "left")
        .select(
            "key",
            F.when(F.col("done"), "already_done")
            .when(F.col("problem").isNotNull(), "failed")
            .otherwise("processed")
            .alias("status"),
            F.when(~F.col("done") & F.col("problem").isNull(), F.coalesce("n", F.lit(0)))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("rows_written"),
        )
    )
    if table is not None:
        from sidecar_lake.sinks.catalog_table import register_catalog

        register_catalog(spark, catalog_root, table)
    return SyncResult(status, marked, rejected, written, write.files)


def choose_latest_key(rows: DataFrame) -> DataFrame:
    """Keep, for each clip identity, only the rows of the key that sorts last."""
    winners = rows.groupBy(*CLIP_ID_COLUMNS).agg(F.max("key").alias("key"))
    return rows.join(winners, [*CLIP_ID_COLUMNS, "key"], "left_semi")


@dataclass
class ReplaceResult:
    """The outcome of replacing clips: replaced keys, rejected keys and the write."""

    replaced: DataFrame  # key of every accepted, non-empty chosen key
    rejected: DataFrame  # key, error, packet_no
    write: catalog_writer.CatalogWrite
    marked: DataFrame | None


def replace_clips(
    spark: SparkSession,
    raw_objects: DataFrame,
    catalog_root: str,
    chosen: DataFrame,
    prefix: str = RAW_PREFIX,
    processed_at: datetime | None = None,
    mark_empty: bool = True,
) -> ReplaceResult:
    """Re-decode the chosen keys and replace their clips' rows on every date.

    The identity of a replaced clip comes from its new rows. Rejected keys
    leave their old rows; an accepted empty key removes nothing. When two
    chosen keys give the same identity, the key that sorts last wins.
    Accepted keys are marked in the ledger again, empty ones only with
    ``mark_empty``.
    """
    configure(spark)
    typed = decode_pending(raw_objects, chosen.select("key").distinct(), prefix)
    rows = stage(choose_latest_key(decode.detection_rows(typed, keep=("key",))), "replacement-rows")
    ids = rows.select(*CLIP_ID_COLUMNS).distinct()
    write = catalog_writer.rewrite_dates(spark, catalog_root, ids, rows.select(*DETECTION_COLUMNS))
    accepted = typed.where(F.col("problem").isNull() & (F.lit(mark_empty) | (F.size("packets") > 0)))
    marked = ledger_writer.append_keys(catalog_root, accepted.select("key"), processed_at)
    return ReplaceResult(rows.select("key").distinct(), decode.rejected_files(typed), write, marked)


def changed_keys(raw_objects: DataFrame, lines: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Listed keys uploaded again after their last ledger mark."""
    last = parse_ledger(lines).groupBy("key").agg(F.max("processed_at").alias("last_processed_at"))
    listed = list_clips(raw_objects, prefix).select("key", "modified_at")
    return listed.join(last, "key").where(F.col("modified_at") > F.col("last_processed_at"))


def replace_changed_clips(
    spark: SparkSession, raw_objects: DataFrame, catalog_root: str, prefix: str = RAW_PREFIX
) -> ReplaceResult:
    """Upsert clips whose sidecar was uploaded again after it was processed.

    A changed sidecar that is empty now replaces nothing and is not marked, so
    it stays in the report of changed clips.
    """
    chosen = stage(changed_keys(raw_objects, ledger_lines(spark, catalog_root), prefix), "changed-keys")
    return replace_clips(spark, raw_objects, catalog_root, chosen, prefix, mark_empty=False)


def backfill(
    spark: SparkSession, raw_objects: DataFrame, catalog_root: str, key_prefix: str, prefix: str = RAW_PREFIX
) -> ReplaceResult:
    """Reprocess every clip key starting with ``key_prefix``, ignoring the ledger."""
    chosen = list_clips(raw_objects, prefix).where(F.col("key").startswith(key_prefix)).select("key")
    return replace_clips(spark, raw_objects, catalog_root, chosen, prefix)


def remove_orphans(
    spark: SparkSession, raw_objects: DataFrame, catalog_root: str, prefix: str = RAW_PREFIX
) -> tuple[DataFrame, catalog_writer.CatalogWrite]:
    """Remove all rows of catalog clips whose video is gone from the raw area.

    Returns the removed clips (identity and video key) and the write.
    """
    from sidecar_lake.functions.keys import video_key

    catalog = read_detections(spark, detections_path(catalog_root))
    clips = catalog.select(*CLIP_ID_COLUMNS).distinct().withColumn(
        "ts_key", video_key(F.col("session_id"), F.col("tier"), F.col("clip_id"), prefix)
    )
    present = raw_metadata(raw_objects).select(F.col("key").alias("ts_key"))
    orphans = stage(clips.join(present, "ts_key", "left_anti"), "orphans")
    empty = spark.createDataFrame([], catalog.schema)
    write = catalog_writer.rewrite_dates(spark, catalog_root, orphans, empty)
    return orphans, write


def compact_ledger(
    spark: SparkSession, catalog_root: str, moment: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write the ledger's distinct keys with their first processing time as one object.

    Returns the compacted records and the replaced objects. The replaced
    objects stay readable until an operator removes them, so readers never see
    a smaller key set; with both present the key set and first times are
    unchanged.
    """
    lines = ledger_lines(spark, catalog_root)
    replaced = stage(lines.select("manifest").distinct(), "replaced-ledger-objects")
    records = parse_ledger(lines).groupBy("key").agg(F.min("processed_at").alias("processed_at"))
    records = stage(records, "compacted-ledger")
    ledger_writer.write_compacted(catalog_root, records, moment or datetime.now(timezone.utc))
    return records, replaced
