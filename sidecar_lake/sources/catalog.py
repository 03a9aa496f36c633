"""The detections catalog: Parquet under ``{root}/detections/date=YYYY-MM-DD/``.

The catalog root also holds the ledger under ``{root}/_manifest/``; Spark skips
names starting with an underscore, so the ledger never shows up as data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sidecar_lake import schema
from sidecar_lake.session import configure


class EmptyCatalogError(ValueError):
    """Raised when a catalog that should hold detections holds none."""


def detections_path(root: str) -> str:
    return f"{root.rstrip('/')}/detections"


def ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def scan_detections(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet scan of a detections location, or None when it does not exist."""
    configure(spark)
    try:
        return spark.read.schema(schema.DETECTIONS).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """Read a detections location with the catalog schema; a missing one is empty.

    ``date`` comes from the partition directories when the location is
    partitioned, and from the column itself for a single table.
    """
    scan = scan_detections(spark, path)
    return scan if scan is not None else spark.createDataFrame([], schema.DETECTIONS)


def require_rows(detections: DataFrame) -> DataFrame:
    """Fail when the catalog has no rows; reads at most one row to decide."""
    if detections.isEmpty():
        raise EmptyCatalogError("the detections catalog is empty")
    return detections


def catalog_scan(spark: SparkSession, path: str, view: str = "detections") -> DataFrame:
    """Expose a catalog as the temporary view ``detections``; empty is an error."""
    df = require_rows(read_detections(spark, path))
    df.createOrReplaceTempView(view)
    return df


def open_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The detections of a catalog root."""
    return read_detections(spark, detections_path(root))
