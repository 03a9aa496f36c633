"""Jobs over the raw area and the ledger of a tables folder.

Listing, parsing and cross-checking read keys and metadata only. Jobs that
need bytes decide first which keys to read, then read just those, decode them
on the executors and accept or reject each file as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake.functions.keys import normalize_prefix
from sidecar_lake.functions.timestamps import utc_date, with_iso_utc
from sidecar_lake.operators import content_audit, decode, encode, inventory, run_history
from sidecar_lake.plans.clip_states import ClipStates, describe
from sidecar_lake.schema import RAW_PREFIX
from sidecar_lake.session import configure, new_work_dir, stage
from sidecar_lake.sinks.quarantine import add_rejections
from sidecar_lake.sinks.sidecar_objects import write_sidecars
from sidecar_lake.sources import tables
from sidecar_lake.sources.ledger import ledger_keys, parse_ledger
from sidecar_lake.sources.raw_area import all_clip_bytes, list_clips, parse_clip_keys, read_clip_bytes


def clip_key_parse(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Raw object keys split into session, tier and clip stem; other keys dropped."""
    raw = tables.raw_objects(spark, tables_dir).select("key")
    return parse_clip_keys(raw, prefix)


def raw_clip_listing(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Every clip sidecar with its size and upload time, contents unread."""
    return list_clips(tables.raw_objects(spark, tables_dir), prefix)


def pending_clips(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """The sync's dry run: listed clip keys not in the ledger. Writes nothing."""
    raw = tables.raw_objects(spark, tables_dir)
    return inventory.pending_clips(raw, tables.manifest_lines(spark, tables_dir), prefix)


def raw_clip_scan(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """The bytes of each pending clip sidecar and of nothing else.

    The pending key set is decided from keys alone before bytes are read.
    """
    return _pending_bytes(spark, tables_dir, prefix)


def _pending_bytes(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    raw = tables.raw_objects(spark, tables_dir)
    pending = inventory.pending_clips(raw, tables.manifest_lines(spark, tables_dir), prefix)
    return read_clip_bytes(raw, stage(pending.select("key"), "pending-keys"), prefix, few=True)


def _all_clips_typed(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    return decode.decode_files(all_clip_bytes(tables.raw_objects(spark, tables_dir), prefix))


def klv_decode(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """One row per packet of every clip sidecar that decodes without error."""
    decoded = decode.decode_files(all_clip_bytes(tables.raw_objects(spark, tables_dir), prefix))
    return decode.packet_rows(decoded)


def klv_decode_errors(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Clip sidecars that fail to decode, with the error and packet index."""
    decoded = decode.decode_files(all_clip_bytes(tables.raw_objects(spark, tables_dir), prefix))
    return decode.decode_errors(decoded)


def detections_from_klv(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Typed catalog rows of every accepted clip sidecar, ledger ignored."""
    return decode.detection_rows(_all_clips_typed(spark, tables_dir, prefix))


def rejected_clips(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Clip sidecars that cannot become catalog rows, with the first reason."""
    return decode.rejected_files(_all_clips_typed(spark, tables_dir, prefix))


def timestamp_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct capture-time text with its UTC instant and date, or invalid."""
    texts = tables.edge_detections(spark, tables_dir).select(F.col("timestamp").alias("text"))
    distinct = texts.where(F.col("text").isNotNull()).distinct()
    parsed = with_iso_utc(distinct, "text", "ts_utc")
    return parsed.select(
        "text", F.col("ts_utc").isNotNull().alias("valid"), "ts_utc", utc_date(F.col("ts_utc")).alias("date")
    )


def packet_field_audit(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Per decodable clip sidecar: packets lacking fields or with bad times."""
    return decode.packet_field_audit(_all_clips_typed(spark, tables_dir, prefix))


def clip_identity_mismatch(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Packets naming another session or clip than their object key."""
    decoded = decode.decode_files(all_clip_bytes(tables.raw_objects(spark, tables_dir), prefix))
    return decode.clip_identity_mismatch(decoded, prefix)


def clip_error_quarantine(
    spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX, quarantine: str | None = None
) -> DataFrame:
    """Pending clip sidecars that cannot be decoded or typed, with the first reason.

    They are also added to the table at ``quarantine``, by default a new one in
    the shared work folder.
    """
    typed = decode.decode_files(_pending_bytes(spark, tables_dir, prefix))
    rejected = stage(decode.rejected_files(typed), "rejected-clips")
    add_rejections(spark, quarantine or new_work_dir(spark, "quarantine"), rejected)
    return rejected


def upload_latency(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Delay between a clip's last captured detection and its sidecar's upload."""
    ends = decode.clip_capture_end(_all_clips_typed(spark, tables_dir, prefix))
    return ends.select(
        "key",
        "captured_until",
        "modified_at",
        ((F.unix_micros("modified_at") - F.unix_micros("captured_until")) / F.lit(1_000_000.0)).alias(
            "latency_seconds"
        ),
    )


def ledger_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank ledger record with its key and UTC processing time."""
    return parse_ledger(tables.manifest_lines(spark, tables_dir))


def ledger_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of processed clip keys."""
    return ledger_keys(tables.manifest_lines(spark, tables_dir))


def changed_processed_clips(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Processed sidecars uploaded again after they were last marked."""
    raw = tables.raw_objects(spark, tables_dir)
    return inventory.changed_processed_clips(raw, tables.manifest_lines(spark, tables_dir), prefix)


def catalog_ledger_reconcile(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Clip keys missing from the listing, the ledger or the catalog."""
    return inventory.catalog_ledger_reconcile(
        tables.raw_objects(spark, tables_dir),
        tables.manifest_lines(spark, tables_dir),
        tables.detections(spark, tables_dir),
        prefix,
    )


def raw_area_inventory(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Objects and bytes in the raw area by kind."""
    return inventory.raw_area_inventory(tables.raw_objects(spark, tables_dir), prefix)


def unpaired_clip_objects(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Sidecars without their video and videos without their sidecar."""
    return inventory.unpaired_clip_objects(tables.raw_objects(spark, tables_dir), prefix)


def pending_backlog_by_session(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Pending sidecars, their bytes and the oldest upload per session."""
    raw = tables.raw_objects(spark, tables_dir)
    return inventory.pending_backlog_by_session(raw, tables.manifest_lines(spark, tables_dir), prefix)


def encoder_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge detection rows the wire format cannot carry, per clip and reason."""
    return encode.encoder_input_validation(tables.edge_detections(spark, tables_dir))


def klv_encode(
    spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX, raw_area: str | None = None
) -> DataFrame:
    """Edge detections encoded into one sidecar per clip; ``klv_encode_refusals`` reports refused clips.

    Each sidecar is also written under its key in the folder ``raw_area``, by
    default a new one in the shared work folder.
    """
    encoded = encode.encode_edge_detections(tables.edge_detections(spark, tables_dir), normalize_prefix(prefix))
    blobs = stage(encode.accepted_blobs(encoded), "encoded-sidecars")
    write_sidecars(blobs, raw_area or new_work_dir(spark, "raw-area"))
    return blobs


def klv_encode_refusals(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Edge clips the encoder refuses, with the offending row and reason."""
    encoded = encode.encode_edge_detections(tables.edge_detections(spark, tables_dir), normalize_prefix(prefix))
    return encode.refused_clips(encoded)


def catalog_to_klv(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Catalog clips exported back to sidecar blobs; clips that cannot be are left out."""
    encoded = encode.encode_catalog_clips(tables.detections(spark, tables_dir), prefix)
    return encode.accepted_blobs(encoded)


def catalog_export_refusals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog clips that ``catalog_to_klv`` leaves out, with the reasons."""
    return encode.catalog_export_refusals(tables.detections(spark, tables_dir))


def _marked_clips_typed(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    marked = ledger_keys(tables.manifest_lines(spark, tables_dir))
    return decode.decode_files(read_clip_bytes(tables.raw_objects(spark, tables_dir), marked, prefix))


def catalog_content_audit(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Clips and dates whose catalog rows differ from their processed sidecars; see also ``unaudited_clips``."""
    expected = stage(decode.detection_rows(_marked_clips_typed(spark, tables_dir, prefix)), "audited-rows")
    return content_audit.catalog_differences(expected, tables.detections(spark, tables_dir))


def unaudited_clips(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Processed sidecars that the content audit cannot compare, since they are unreadable or rejected now."""
    return decode.rejected_files(_marked_clips_typed(spark, tables_dir, prefix))


def firmware_reject_rates(spark: SparkSession, tables_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """Share of clip sidecars that cannot be ingested, per device firmware."""
    raw = tables.raw_objects(spark, tables_dir)
    typed = _all_clips_typed(spark, tables_dir, prefix)
    return content_audit.firmware_reject_rates(typed, list_clips(raw, prefix), content_audit.session_firmware(raw, prefix))


def clip_retry_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts and present state of every sidecar that a sync ever rejected."""
    return run_history.clip_retry_status(
        tables.quarantine_log(spark, tables_dir),
        tables.manifest_lines(spark, tables_dir),
        tables.raw_objects(spark, tables_dir),
    )


def clip_state_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Processing and error state of every clip key, through a store that is brought up to date first.

    By default the store is a new one in the shared work folder.
    """
    configure(spark)
    states = ClipStates(spark, store or new_work_dir(spark, "clip-states"))
    states.refresh(tables.manifest_lines(spark, tables_dir), tables.quarantine_log(spark, tables_dir))
    return describe(states.records())


def sync_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every sync run listed, processed, rejected and wrote."""
    return run_history.sync_status_history(
        tables.sync_runs(spark, tables_dir),
        tables.manifest_lines(spark, tables_dir),
        tables.quarantine_log(spark, tables_dir),
    )
