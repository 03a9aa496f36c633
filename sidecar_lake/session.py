"""Session settings the lake relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC rendering of instants, Parquet timestamps that
# other engines read as UTC microseconds (and that Spark pushes filters into),
# and small Arrow batches because one input row of the decoder is a whole file.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the lake's session settings to a session created elsewhere.

    The package's functions are also sent to Python workers by value, so
    executors need no installed copy of the package.
    """
    _ship_package()
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and stage rewrites there, so it must be visible to every
    executor. The folder is read from the session; it is never invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A local session has one machine, so a fresh folder on it is shared
        # by every executor thread.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sidecar-lake-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize a frame as Parquet in the shared work folder and read it back.

    This cuts lineage like a reliable checkpoint, but computes the frame once
    (an eager checkpoint of an unpersisted frame computes it twice) and the
    read-back is columnar, so later steps read only the columns they use.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED = False


def _ship_package() -> None:
    global _SHIPPED
    if not _SHIPPED:
        import sidecar_lake
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sidecar_lake)
        _SHIPPED = True
