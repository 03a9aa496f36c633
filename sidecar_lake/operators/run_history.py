"""What past sync runs did, from run records, ledger objects and the quarantine log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.sources.ledger import parse_ledger
from sidecar_lake.sources.raw_area import metadata


def clip_retry_status(quarantine_log: DataFrame, ledger_lines: DataFrame, raw_objects) -> DataFrame:
    """Per rejected sidecar: failed attempts, last error and whether it still needs attention.

    ``state`` is ``resolved`` if the key was marked in the ledger after its
    last failure, else ``gone`` without such an object, else ``reuploaded`` if
    the object is newer than the failure, else ``failing``.
    """
    # Repeated rows collapse here, before the keys are shuffled.
    failures = quarantine_log.groupBy("key", "run_id", "failed_at").agg(F.min("error").alias("error"))
    per_key = failures.groupBy("key").agg(
        F.count_distinct("run_id").alias("attempts"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
        F.max_by("error", F.struct("failed_at", "run_id")).alias("last_error"),
    )
    marked = parse_ledger(ledger_lines).groupBy("key").agg(F.max("processed_at").alias("marked_at"))
    stored = metadata(raw_objects).groupBy("key").agg(F.max("modified_at").alias("uploaded_at"))
    stored = stored.withColumn("stored", F.lit(True))
    state = (
        F.when(F.col("marked_at") > F.col("last_failed_at"), "resolved")
        .when(F.col("stored").isNull(), "gone")
        .when(F.col("uploaded_at") > F.col("last_failed_at"), "reuploaded")
        .otherwise("failing")
    )
    return per_key.join(marked, "key", "left").join(stored, "key", "left").select(
        "key", "attempts", "first_failed_at", "last_failed_at", "last_error", state.alias("state")
    )


def sync_status_history(sync_runs: DataFrame, ledger_lines: DataFrame, quarantine_log: DataFrame) -> DataFrame:
    """Per sync run: clips listed, marked as processed and failed, and rows written.

    Runs known only from the quarantine log have null times and listing.
    """
    runs = sync_runs.dropDuplicates(["run_id"])
    objects = runs.select("run_id", F.explode(F.array_distinct("ledger_objects")).alias("manifest"))
    marks = parse_ledger(ledger_lines).select("manifest", "key")
    processed = objects.join(marks, "manifest").groupBy("run_id").agg(F.count_distinct("key").alias("processed"))
    failed = quarantine_log.groupBy("run_id").agg(F.count_distinct("key").alias("failed"))
    rows = F.aggregate("files", F.lit(0).cast("long"), lambda total, f: total + F.coalesce(f["rows"], F.lit(0)))
    records = runs.select("run_id", "started_at", "finished_at", "listed", rows.alias("rows_written"))
    return records.join(failed, "run_id", "full").join(processed, "run_id", "left").select(
        "run_id",
        "started_at",
        "finished_at",
        "listed",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("processed", "failed", "rows_written")],
    )
