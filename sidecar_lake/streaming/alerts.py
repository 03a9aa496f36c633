"""Alerts for new near misses, raised as soon as a clip can be watched.

A near miss can be watched once its sidecar and its video are both in the raw
area, and either may arrive first, by any time. The two are streams of their
own, joined on the clip key; Spark keeps what still waits for its partner in the
join's state. Sidecars are decoded as they arrive, so the state holds a short
summary of each clip and never its bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sidecar_lake.functions.keys import clip_key_parts, normalize_prefix
from sidecar_lake.operators import decode
from sidecar_lake.schema import NEAR_MISSES, RAW_PREFIX, SIDECAR_SUFFIX, VIDEO_SUFFIX
from sidecar_lake.session import configure
from sidecar_lake.sources.ledger import ledger_keys
from sidecar_lake.sources.raw_area import stored_bytes
from sidecar_lake.streaming.stream_sync import arriving_objects


def _near_misses(objects: DataFrame, prefix: str, suffix: str) -> DataFrame:
    parts = clip_key_parts(F.col("key"), prefix, suffix)
    in_area = F.col("key").startswith(normalize_prefix(prefix)) & F.col("key").endswith(suffix)
    return objects.where(in_area & parts.ok & (parts.tier == NEAR_MISSES))


def ready_near_misses(objects: DataFrame, processed: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """One row per near-miss clip, not among the ``processed`` keys, whose sidecar and video are both there.

    ``objects`` may be a table or a stream. Besides both keys and the time the
    later one was uploaded, a row tells when the clip starts, how many
    detections it has and of which classes. These are null for a sidecar that
    cannot be read or decoded: its clip can be watched all the same. An object
    that is uploaded again gives no second row.
    """
    sidecars = _near_misses(objects, prefix, SIDECAR_SUFFIX).select("key", "modified_at", stored_bytes().alias("content"))
    decoded = decode.decode_files(sidecars.join(processed.select("key"), "key", "left_anti"))
    accepted, packets = F.col("problem").isNull(), F.col("packets")
    clips = decoded.select(
        "key",
        F.col("modified_at").alias("sidecar_at"),
        F.when(accepted, F.array_min(F.transform(packets, lambda p: p["ts_utc"]))).alias("started_at"),
        F.when(accepted, F.size(packets).cast("long")).alias("detections"),
        F.when(accepted, F.array_sort(F.array_distinct(F.transform(packets, lambda p: p["class_name"])))).alias("classes"),
    )
    stem = F.col("key").substr(F.lit(1), F.length("key") - len(VIDEO_SUFFIX))
    videos = _near_misses(objects, prefix, VIDEO_SUFFIX).select(
        F.concat(stem, F.lit(SIDECAR_SUFFIX)).alias("key"), F.col("key").alias("ts_key"), F.col("modified_at").alias("video_at")
    )
    ready = clips.join(videos, "key").dropDuplicates(["key"])
    return ready.select("key", "ts_key", F.greatest("sidecar_at", "video_at").alias("ready_at"), "started_at", "detections", "classes")


def _processed_at_start(ledger_lines: DataFrame, folder: str) -> DataFrame:
    """The near misses that the ledger held when the stream was first started, stored in ``folder``.

    A start that was interrupted here is repeated; keys stored twice do no harm.
    """
    spark = ledger_lines.sparkSession
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        keys = ledger_keys(ledger_lines)
        keys.where(F.col("key").contains(f"/{NEAR_MISSES}/")).write.mode("append").parquet(folder)
    return spark.read.schema("key string").parquet(folder)


def start_alert_stream(
    spark: SparkSession,
    landing_dir: str,
    ledger_lines: DataFrame,
    alerts_dir: str,
    checkpoint_dir: str,
    prefix: str = RAW_PREFIX,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append an alert to the Parquet table ``alerts_dir`` for every near miss that becomes ready.

    Objects arrive as for the streaming sync. The stream takes up what has
    arrived and stops, or with ``processing_time`` runs on at that interval.
    Started again with the same checkpoint folder it goes on where it stopped;
    the folder's state and the table's own log keep an alert from being lost or
    written twice. The ledger is read at the first start only, and never written.
    """
    configure(spark)
    processed = _processed_at_start(ledger_lines, f"{checkpoint_dir.rstrip('/')}/processed-at-start")
    alerts = ready_near_misses(arriving_objects(spark, landing_dir, max_files_per_trigger), processed, prefix)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    writer = alerts.writeStream.format("parquet").option("path", alerts_dir).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**trigger).start()
