"""The incremental sync as a Structured Streaming query over arriving objects.

New raw-area objects arrive as Parquet files of the objects table (key,
size, modified_at, content) in a landing folder. Each micro-batch runs the
batch sync on the objects that arrived, through ``foreachBatch``; the sync is
idempotent (ledger plus clip-date check), so the at-least-once delivery of
``foreachBatch`` never duplicates rows. Progress lives in the streaming
checkpoint, so a stopped stream resumes where it stopped. A log of written
clip-dates beside it makes the catalog the same however the arrivals fall into
micro-batches.

There is no watermark and no age limit: an object uploaded weeks after its
capture, or with an old modification time, is ingested like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sidecar_lake.plans.sync import run_sync
from sidecar_lake.schema import RAW_OBJECTS, RAW_PREFIX
from sidecar_lake.session import configure
from sidecar_lake.streaming.write_log import WriteLog

# Files are never skipped for their age.
_NO_AGE_LIMIT = "365000d"


def _write_log(checkpoint_dir: str, batch_id: int) -> WriteLog:
    return WriteLog(f"{checkpoint_dir.rstrip('/')}/written-clip-dates", batch_id)


def arriving_objects(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw-area objects from Parquet files landing in a folder."""
    reader = (
        spark.readStream.schema(RAW_OBJECTS)
        .option("maxFileAge", _NO_AGE_LIMIT)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_sync_stream(
    spark: SparkSession,
    landing_dir: str,
    catalog_root: str,
    checkpoint_dir: str,
    prefix: str = RAW_PREFIX,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming sync; each micro-batch is one batch sync run.

    ``max_files_per_trigger`` bounds a micro-batch, so a large backlog is
    worked off in several commits instead of one very large one.
    """
    configure(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        run_sync(batch.sparkSession, batch, catalog_root, prefix, log=_write_log(checkpoint_dir, batch_id))

    writer = (
        arriving_objects(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_stream_until_idle(
    spark: SparkSession, landing_dir: str, catalog_root: str, checkpoint_dir: str, prefix: str = RAW_PREFIX
) -> None:
    """Process everything that has arrived, then stop (restartable later)."""
    query = start_sync_stream(spark, landing_dir, catalog_root, checkpoint_dir, prefix, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_file_tree_sync_stream(
    spark: SparkSession,
    root: str,
    catalog_root: str,
    checkpoint_dir: str,
    prefix: str = RAW_PREFIX,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The streaming sync over a raw area stored as a folder tree.

    Spark's binary file stream reports files as they arrive (only their path,
    length and modification time are selected, so no bytes are read); each
    micro-batch runs the batch sync over the tree restricted to the arrived
    keys, which reads just their bytes. That stream does not report zero-byte
    files or names starting with ``.`` or ``_``; the batch sync over the whole
    tree picks those up.
    """
    import re

    from pyspark.sql import functions as F

    from sidecar_lake.sources.file_tree import FileTree

    configure(spark)
    tree = FileTree(spark, root)
    base = tree.base_path().rstrip("/")
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", _NO_AGE_LIMIT)
        .load(root)
        .select(
            F.regexp_extract("path", "^.*?" + re.escape(base + "/") + "(.*)$", 1).alias("key"),
            F.col("length").alias("size"),
            F.col("modificationTime").alias("modified_at"),
        )
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        run_sync(batch.sparkSession, tree.restricted(batch), catalog_root, prefix, log=_write_log(checkpoint_dir, batch_id))

    writer = arrivals.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
