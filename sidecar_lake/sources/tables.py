"""The lake's tables stored side by side as Parquet in one folder.

A tables folder holds ``raw_objects``, ``manifest_lines``, ``detections``,
``edge_detections``, ``sync_runs`` and ``quarantine_log`` as ``{name}.parquet``. Each reader applies the lake's
schema, so column types do not depend on how a writer stored them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidecar_lake import schema
from sidecar_lake.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, struct) -> DataFrame:
    configure(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def raw_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects of the raw area: key, size, modified_at and content."""
    return _read(spark, tables_dir, "raw_objects", schema.RAW_OBJECTS)


def manifest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of the ledger's JSON Lines objects."""
    return _read(spark, tables_dir, "manifest_lines", schema.LEDGER_LINES)


def detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detections catalog stored as one table."""
    return _read(spark, tables_dir, "detections", schema.DETECTIONS)


def edge_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections waiting on the edge to be encoded into sidecars."""
    return _read(spark, tables_dir, "edge_detections", schema.EDGE_DETECTIONS)


def sync_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per sync run."""
    return _read(spark, tables_dir, "sync_runs", schema.SYNC_RUNS)


def quarantine_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sidecars rejected by past sync runs, once per run."""
    return _read(spark, tables_dir, "quarantine_log", schema.QUARANTINE_LOG)
