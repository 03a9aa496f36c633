"""Appends to the ledger of processed clip keys.

Each call writes one new ledger object (a directory of JSON Lines part files
committed by one Spark job) named after the UTC time of the call, so objects
never overwrite each other and several writers could share a ledger.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidecar_lake.sources.catalog import ledger_path

# Text layout of processed_at: ISO 8601 with microseconds and a +00:00 offset.
PROCESSED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def object_name(moment: datetime) -> str:
    """``{yyyymmddThhmmss}Z-{8 hex}``: sortable by time and unique per call."""
    return f"{moment.strftime('%Y%m%dT%H%M%S')}Z-{uuid.uuid4().hex[:8]}"


def append_keys(catalog_root: str, keys: DataFrame, moment: datetime | None = None) -> DataFrame | None:
    """Mark keys as processed with one UTC time for the whole call.

    ``keys`` must be deterministic (for instance derived from a checkpointed
    frame). Returns the records written (key, processed_at), or None when
    there were no keys, in which case nothing is written.
    """
    moment = (moment or datetime.now(timezone.utc)).astimezone(timezone.utc)
    records = keys.select("key").distinct().select("key", F.lit(moment).alias("processed_at"))
    if records.isEmpty():
        return None
    (
        records.write.mode("errorifexists")
        .option("timestampFormat", PROCESSED_AT_FORMAT)
        .json(f"{ledger_path(catalog_root)}/{object_name(moment)}")
    )
    return records


def write_compacted(catalog_root: str, records: DataFrame, moment: datetime | None = None) -> str:
    """Write compacted ledger records (key, processed_at) as one new object."""
    moment = (moment or datetime.now(timezone.utc)).astimezone(timezone.utc)
    target = f"{ledger_path(catalog_root)}/{object_name(moment)}-compacted"
    records.select("key", "processed_at").write.mode("errorifexists").option(
        "timestampFormat", PROCESSED_AT_FORMAT
    ).json(target)
    return target
