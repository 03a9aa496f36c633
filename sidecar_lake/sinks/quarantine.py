"""The table of sidecars set aside by a sync, each key and reason stored once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COLUMNS = ["key", "error", "packet_no"]


def add_rejections(spark: SparkSession, path: str, rejected: DataFrame) -> None:
    """Append the rejections (key, error, packet_no) that the table does not hold yet.

    ``rejected`` should be stored or cheap, since it is read twice. Without new
    rejections nothing is written.
    """
    fresh = rejected.select(*_COLUMNS).distinct()
    try:
        known = spark.read.schema("key string, error string, packet_no int").parquet(path).alias("known")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    else:
        same = F.lit(True)
        for name in _COLUMNS:
            same = same & F.col(f"fresh.{name}").eqNullSafe(F.col(f"known.{name}"))
        fresh = fresh.alias("fresh").join(known, same, "left_anti")
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(path)
